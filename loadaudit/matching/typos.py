"""Typo detection for keys and names, based on edit distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, least, levenshtein, lit

from loadaudit.frames import with_labels, union_all
from loadaudit.functions.text import cleaned
from loadaudit.inspection.keys import orphan_keys
from loadaudit.operators.groups import first_per_key
from loadaudit.operators.joins import lookup, many_to_many_join
from loadaudit.operators.pairs import self_join_by_key
from loadaudit.operators.similarity import fuzzy_join
from loadaudit.sources.campus import Records
from loadaudit.sources.scratch import checkpoint, staged

_MIN_FREQUENCY_RATIO = 5


def suggest_keys(records: Records) -> DataFrame:
    """For each unknown person id and course code, the known ones that are a single edit away.

    ``candidates`` counts them and ``suggestion`` is the smallest. Only a suggestion that is the
    sole candidate is safe to apply without a look.
    """
    parent_tables = {"faculty_id": records.faculty, "course_code": records.courses}
    unknown_keys = checkpoint(
        union_all(
            with_labels(orphan_keys(records.assignments, parent, key), column_name=key)
            for key, parent in parent_tables.items()
        )
    )
    known_keys = union_all(
        with_labels(parent.select(cleaned(key).alias("text")), column_name=key)
        for key, parent in parent_tables.items()
    )
    probes = unknown_keys.select("column_name", col("key_value").alias("text"))
    suggestions = (
        fuzzy_join(
            checkpoint(known_keys.dropna().distinct()),
            probes,
            ["column_name"],
            max_distance=1,
        )
        .groupBy("column_name", col("probing_text").alias("key_value"))
        .agg(count("*").alias("candidates"), F.min("indexed_text").alias("suggestion"))
    )
    return lookup(
        unknown_keys, suggestions, ["column_name", "key_value"], "left"
    ).fillna(0)


def suggest_departments(
    faculty: DataFrame, courses: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest corrections for department names within ``max_distance`` edits of a far more frequent one.

    A misspelled department causes a mismatch on every section of that person or course. If the
    closest frequent name is also misspelled, suggestions are resolved transitively.
    """
    names = union_all(
        table.select(cleaned("department").alias("text"))
        for table in (faculty, courses)
    )
    spellings = staged(
        names.dropna().groupBy("text").count().withColumn("scope", lit("campus"))
    )
    pairs = fuzzy_join(spellings, spellings, ["scope"], max_distance).select(
        col("probing_text").alias("department"),
        col("indexed_text").alias("suggestion"),
        "distance",
    )
    counts = spellings.select("text", "count")
    candidates = (
        lookup(pairs, counts.toDF("department", "records"), "department")
        .transform(
            lookup, counts.toDF("suggestion", "suggestion_records"), "suggestion"
        )
        .filter(col("suggestion_records") >= _MIN_FREQUENCY_RATIO * col("records"))
    )
    nearest_first = ["distance", desc("suggestion_records"), "suggestion"]
    best_matches = staged(first_per_key(candidates, ["department"], nearest_first))
    next_hops = best_matches.select(
        col("department").alias("via"), "suggestion", "suggestion_records"
    )
    resolved, pending = [], best_matches
    # Each hop leads to a name several times as frequent, so few iterations are needed.
    while not resolved or not pending.isEmpty():
        resolved.append(
            lookup(
                pending,
                next_hops.select(col("via").alias("suggestion")),
                "suggestion",
                "anti",
            )
        )
        pending = pending.drop("suggestion_records").withColumnRenamed(
            "suggestion", "via"
        )
        pending = staged(
            lookup(pending, next_hops, "via").select(*best_matches.columns)
        )
    return union_all(resolved).withColumn(
        "distance", levenshtein("department", "suggestion")
    )


def near_duplicate_people(people: DataFrame, max_distance: int = 2) -> DataFrame:
    """Find pairs of curated people in the same department with names within ``max_distance`` edits."""
    key_columns = ["department", "text"]
    normalized = checkpoint(
        people.select(
            "faculty_id", "department", cleaned("full_name").alias("text")
        ).dropna()
    )
    ids_ascending = col("a_faculty_id") < col("b_faculty_id")
    exact_matches = self_join_by_key(normalized, key_columns, ids_ascending).withColumn(
        "distance", lit(0)
    )

    # Deduplicate names so each is compared once, regardless of how many people share it.
    names = checkpoint(normalized.select(*key_columns).distinct())
    fuzzy_matches = fuzzy_join(
        names, names, ["department"], max_distance, probe_may_be_shorter=False
    )
    pairs = fuzzy_matches.filter(
        "length(indexed_text) < length(probing_text) OR indexed_text < probing_text"
    )
    join_sides = [
        (
            normalized.toDF(f"{side}_id", "department", f"{side}_text"),
            ["department", f"{side}_text"],
        )
        for side in ("indexed", "probing")
    ]
    return (
        many_to_many_join(checkpoint(pairs), *join_sides)
        .select(
            least("indexed_id", "probing_id").alias("a_faculty_id"),
            greatest("indexed_id", "probing_id").alias("b_faculty_id"),
            "department",
            "distance",
        )
        .unionByName(exact_matches.drop("text"))
    )
