import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadaudit.llm.queries import TOKENIZER, token_counts
from loadaudit.llm.token_counts import TokenCounter, count_bpe_tokens, with_token_counts
from tests.compare import records
from tests.llm.corpora import (
    TextGenerator,
    make_documents,
    table,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"Hello wor ld 's 'LL 42 !? é ΣΑΣ İ ß ǅ 漢字 한 😀 ½ </w> <|endoftext|> <|ENDOFTEXT|> <|startof".split(),
    *" \n\t\r\0\x1c\x85\xa0\u2003\u200b\u3000\u0301",
    *[" "] * 6,
]


def get_tokenizer_path(name=TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"]) / name


def reference_token_counts(texts, name=TOKENIZER):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@settings(deadline=None, database=None)
@given(
    st.text("ab", max_size=24),
    st.permutations(["a a", "a b", "b a", "aa a", "ab a", "aa aa", "b ab"]),
)
def test_heap_based_bpe_count_matches_naive_bpe(word, merges):
    ranks = {tuple(merge.split()): rank for rank, merge in enumerate(merges)}
    symbols = list(word)
    while candidates := [
        (ranks[pair], n)
        for n, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in ranks
    ]:
        _, index = min(candidates)
        symbols[index : index + 2] = ["".join(symbols[index : index + 2])]
    assert count_bpe_tokens(list(word), ranks) == len(symbols)


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_counts_match_tokenizers_library_on_edge_cases(name):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)
    ]
    code_points = [*range(0x3100), *rng.sample(range(0xE000, 0x20000), 3000)]
    texts += [
        f"A{chr(point)} {chr(point)}1{chr(point) * 2}\n's{chr(point)}!"
        for point in code_points
    ]
    counter = TokenCounter(json.loads(get_tokenizer_path(name).read_bytes()))
    assert counter.count_all(
        pa.array(["skipped", *texts])[1:]
    ).tolist() == reference_token_counts(texts, name)


def test_query_counts_tokens_without_truncation(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "a " * 2048,
        "a " * 2049,
        "ab" * 50_000,
        TextGenerator(0).prose(800_000),
        "Zoë",
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = records(token_counts(spark, tmp_path).orderBy("doc_id"))
    assert [row.n_tokens for row in rows] == reference_token_counts(texts)
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]
    assert [row.doc_id for row in rows if row.over_limit] == [4, 5, 6]


def test_handles_null_ids_duplicates_column_conflicts_and_empty_input(spark):
    docs_df = with_conflicting_columns(table(spark, [(None, "a cat")] * 2))
    counts_df = with_token_counts(docs_df, get_tokenizer_path())
    assert sorted(counts_df.columns) == sorted(docs_df.columns)
    assert [(row.n_tokens, row.row) for row in records(counts_df)] == [(2, "own")] * 2
    assert with_token_counts(docs_df.limit(0), get_tokenizer_path()).isEmpty()


def test_rejects_unsupported_option_that_affects_counts():
    spec = json.loads(get_tokenizer_path().read_bytes())
    spec["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        TokenCounter(spec)
