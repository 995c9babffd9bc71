"""Text corpus preprocessing for language model training.

Operators take DataFrames of documents with an integer ``doc_id`` and a ``text`` column. Other
columns pass through unchanged unless an operator overwrites them with an output of the same name.
Texts are never truncated, and empty input produces an empty result with the usual schema. Each
operator documents how it handles nulls, ties and duplicate rows.
"""
