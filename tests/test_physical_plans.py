"""Test physical plan properties that affect scalability but are not visible in query results."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, spark_partition_id, when

from loadaudit.catalog import all_queries
from loadaudit.curation import tables
from loadaudit.operators.groups import mark_surplus
from loadaudit.operators.joins import lookup, repeat_rows, tiled_join
from loadaudit.operators.ordered import OrderedGroups
from loadaudit.schemas import ASSIGNMENTS, COURSES, FACULTY
from loadaudit.session import PAIR_ROWS
from loadaudit.validation.detectors import find_overlapping_pairs
from tests.campuses import assignment, course, person, write_campus

QUERIES = all_queries()


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": 1000})

    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def like_a_cluster(settings):
    """Simulate cluster-scale data by disabling auto-broadcast joins and targeting 4 KB partitions."""
    settings(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        }
    )


def max_partition_fraction(df):
    partition_counts_df = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    return max(sizes) / sum(sizes)


def make_single_key_df(spark, num_rows):
    return spark.range(num_rows, numPartitions=16).withColumn(
        "key", (col("id") < 0).cast("string")
    )


def test_overload_rule_uses_column_pruning_and_partial_aggregation(
    spark, small_campus, plan_of
):
    plan = plan_of(QUERIES["rule_overload"](spark, small_campus))
    assert set(re.findall("ReadSchema: struct<(.*)>", plan)) == {
        "faculty_id:string,scheduled_hours_per_week:string",
        "faculty_id:string,max_load_hours_per_week:int",
    }
    assert "partial_sum" in plan


def test_overlap_rule_reuses_exchange(spark, small_campus, plan_of):
    findings_df = QUERIES["rule_time_overlap"](spark, small_campus)
    findings_df.collect()
    assert "ReusedExchange" in plan_of(findings_df)


def test_mark_surplus_shuffles_once_without_skew(spark, plan_of):
    assert (
        plan_of(
            mark_surplus(spark.range(100), col("id") % 50, ["id"], "surplus")
        ).count("Exchange")
        == 1
    )


def test_lookup_against_aggregated_table_uses_skew_join(spark, like_a_cluster, plan_of):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000).alias("key")
    facts_df = spark.range(60_000, numPartitions=16).select(
        key, md5(col("id").cast("string")).alias("text")
    )
    joined_df = lookup(
        facts_df, spark.range(10_000).groupBy(key).count(), "key", "left"
    )
    aggregated_df = joined_df.groupBy("key").agg(F.max("text"), F.sum("count"))
    aggregated_df.collect()
    assert "skew=true" in plan_of(aggregated_df)


def test_large_group_of_identical_rows_is_split_into_slices(spark, like_a_cluster):
    groups = OrderedGroups.of(
        make_single_key_df(spark, 48_000).withColumn("id", lit(1)), ["key"], ["id"]
    )
    assert (
        groups.sliced.groupBy("_slice").count().agg(F.max("count")).first()[0]
        <= 48_000 / 4
    )


def test_tiled_join_distributes_single_key_across_partitions(
    spark, like_a_cluster, settings
):
    settings({PAIR_ROWS: 50})
    df = make_single_key_df(spark, 600)
    assert (
        max_partition_fraction(
            tiled_join(df, df.withColumnRenamed("id", "other"), ["key"])
        )
        < 0.2
    )


def test_repeat_rows_distributes_copies_across_partitions(spark, like_a_cluster):
    assert (
        max_partition_fraction(repeat_rows(spark.range(1), lit(1_000_000), "number"))
        < 0.2
    )


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("join_capacity", 1_500_000),
        ("rule_department_mismatch", 1_500_000),
        ("near_duplicate_faculty", 2_878_800),
    ],
)
def test_join_key_skewed_on_both_sides_is_spread_across_partitions(
    spark, like_a_cluster, tmp_path, name, rows
):
    near_duplicates = [
        person(f"F{n}", name=("Ana Marsh", "Anna Marsh")[n % 2]) for n in range(2_400)
    ]
    raw_tables = {
        ASSIGNMENTS: [assignment(f"S{n}", "") for n in range(3_000)],
        FACULTY: [person("", "Law")] * 500 + near_duplicates,
        COURSES: [course("P1")],
    }
    result_df = QUERIES[name](spark, write_campus(tmp_path, raw_tables))
    assert result_df.count() == rows and max_partition_fraction(result_df) < 0.2


def test_overlap_detection_skips_pairs_with_same_section_id(spark):
    # All rows overlap, so a pairwise check would take 4 * 10**10 comparisons.
    num_rows = 200_000
    sections_df = spark.range(num_rows, numPartitions=8).selectExpr(
        "if(id = 7, 'OTHER', 'PLACEHOLDER') AS section_id",
        "'F1' AS faculty_id",
        "TIMESTAMP_NTZ '2023-01-01 00:00:00' + id * INTERVAL 1 SECOND AS start_date",
        "TIMESTAMP_NTZ '2023-06-01 00:00:00' AS end_date",
    )
    assert find_overlapping_pairs(sections_df).count() == num_rows - 1
