import re

from hypothesis import given, settings
from hypothesis import strategies as st

from loadaudit.llm.words import ngram_hashes, word_hashes


@settings(deadline=None, database=None)
@given(st.text("abÄäß1 ,_\nж😀", max_size=40))
def test_word_hash_is_independent_of_position(text):
    words = re.findall(r"[^\W_]+", text.casefold())
    hashes = word_hashes(text).tolist()
    assert hashes == [word_hashes(word).item() for word in words]
    assert len(set(hashes)) == len(set(words))


def test_unspaced_scripts_are_tokenized_per_character():
    assert word_hashes("ab漢字cd").tolist() == word_hashes("ab 漢 字 cd").tolist()


def test_ngram_hashes_depend_on_word_order():
    first, second, third = ngram_hashes(word_hashes("a b a b"), 2)
    assert first == third != second
    assert (
        ngram_hashes(word_hashes(None), 2).size
        == ngram_hashes(word_hashes("a"), 2).size
        == 0
    )
