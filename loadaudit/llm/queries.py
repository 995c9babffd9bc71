"""Queries that run each corpus operator with production settings on a full table in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from loadaudit.llm.decontamination import Decontamination, split_questions_and_answers
from loadaudit.llm.language import LanguageProfiles, learn_profiles, with_language
from loadaudit.llm.mixing import Mixture, round_robin_weights
from loadaudit.llm.near_duplicates import NearDuplicateDetector
from loadaudit.llm.neighbours import NeighbourSearch
from loadaudit.llm.rows import text_or_empty
from loadaudit.llm.secret_ledger import BASE_RULES, SecretLedger
from loadaudit.llm.sharding import shuffle_into_shards, write_shards
from loadaudit.llm.surrogates import Pseudonymizer
from loadaudit.llm.token_counts import with_token_counts
from loadaudit.llm.url_filter import UrlRule, classify_urls
from loadaudit.sources.scratch import resolve_output_folder, open_output_store

SURROGATE_SECRET = "spark.loadaudit.surrogateSecret"
TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SHARDS = 16
QUERY_STRIDE = 20
MIXTURE = Mixture(round_robin_weights([5, 2, 1]), volume=1.5, max_copies=2)
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table}.parquet")


def is_held_out() -> Column:
    """Flag the 25% of documents held out from language profile training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def training_profiles(docs: DataFrame) -> LanguageProfiles:
    """Train language profiles on the documents outside the holdout set."""
    return learn_profiles(docs.filter(~is_held_out()))


def benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    return split_questions_and_answers(read_table(spark, folder, "benchmark"))


def secret_spans(
    spark: SparkSession, folder: str, ledger_path: str | None = None
) -> DataFrame:
    """Return each document's credential spans as ``kind:start:end``, storing the ledger at ``ledger_path``.

    The counts and digest cover only the three base rules, so they stay comparable as rules are added.
    Their spans cover the full match: an assignment's span runs from its name to the end of its value.
    """
    findings = SecretLedger(open_output_store(spark, ledger_path)).scan(
        _read_texts(spark, folder), ["doc_id"]
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(labels, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with personal data replaced by realistic surrogates.

    The key is read from ``spark.loadaudit.surrogateSecret``. The default is public and only suitable
    for testing, since anyone with the key can verify guesses of the original values.
    """
    key = spark.conf.get(SURROGATE_SECRET, "public trial key")
    return Pseudonymizer(key.encode()).rewrite(_read_texts(spark, folder))


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return with_token_counts(_read_texts(spark, folder), tokenizer_path).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    profiles = training_profiles(read_table(spark, folder, "documents"))
    predictions = with_language(_read_texts(spark, folder), profiles)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def shard_manifest(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Write the documents as shuffled shards with equal row counts and return a manifest of their contents."""
    sharded = shuffle_into_shards(read_table(spark, folder, "documents"), SHARDS)
    return write_shards(sharded, resolve_output_folder(spark, output_path)).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the smallest id in its cluster of exact and near duplicates."""
    return NearDuplicateDetector().classes(_read_texts(spark, folder))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, with the matching rule or terms."""
    return classify_urls(
        read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document and benchmark item it contains. Uncontaminated documents are omitted."""
    return Decontamination().leaks(
        _read_texts(spark, folder), benchmark_items(spark, folder)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count each document contributes to the training mix, with its source's target."""
    plan = MIXTURE.plan(
        read_table(spark, folder, "documents").select("doc_id", "text", "source")
    )
    sampled_words = col("copies") * col("size")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is a multiple of 20."""
    embeddings = read_table(spark, folder, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    return NeighbourSearch(count=20).search(queries, embeddings)


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
