"""Document builders for tests. All generated words are synthetic."""

import random

from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from loadaudit.frames import literal_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ko ta ti to na ni no ma".split(),
    "sch": "sch ung en er ei ber ach ü st ta".split(),
    "ру": "ру ба ло ви ст но ка же ми до".split(),
}

# Intermediate and output column names used by the operators, plus two names that need escaping.
CONFLICTING_COLUMN_NAMES = (
    "row count size score shard slot bucket copy copies address blob holder node names kind value "
    "line identity n_tokens lang_pred class_id spans host verdict rank cell _left_hash a.b back`tick"
).split()


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame from the rows, padding short rows with nulls."""
    return literal_table(spark, list(rows), StructType.fromDDL(schema))


def make_documents(spark, texts):
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df):
    return df.select(
        "*", *(lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


class TextGenerator(random.Random):
    def words(self, count, lang="ka"):
        return [
            "".join(self.choices(SYLLABLES[lang], k=self.randint(1, 4)))
            for _ in range(count)
        ]

    def prose(self, count, lang="ka"):
        return " ".join(self.words(count, lang))

    def edited(self, words, num_edits):
        """Return a copy of ``words`` with ``num_edits`` random substitutions, insertions or deletions."""
        words = list(words)
        for _ in range(num_edits):
            position = self.randrange(len(words))
            num_removed, num_added = self.choice([(1, 1), (0, 1), (1, 0)])
            words[position : position + num_removed] = self.words(num_added)
        return words
