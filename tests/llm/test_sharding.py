import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from loadaudit.llm.queries import SHARDS, shard_manifest
from loadaudit.llm.sharding import fisher_yates_permutation, shuffle_into_shards
from tests.compare import bag, records
from tests.llm.corpora import make_documents, table, with_conflicting_columns


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert len(slots_by_shard) == num_shards and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_fisher_yates_permutations_are_uniform():
    counts = Counter(
        tuple(fisher_yates_permutation(4, -1, bucket)) for bucket in range(12_000)
    )
    assert (
        set(counts) == set(permutations(range(4)))
        and 400 < min(counts.values()) <= max(counts.values()) < 600
    )


def test_shuffle_order_depends_on_seed_not_partitioning(spark, either_plan):
    def get_shuffled_ids(num_partitions, seed):
        df = spark.range(5_003).repartition(num_partitions)
        sharded = records(
            shuffle_into_shards(df, 7, seed, bucket_bytes=2_000).orderBy(
                "shard", "slot"
            )
        )
        assert_balanced_and_contiguous(sharded, 7)
        return [row.id for row in sharded]

    ids = get_shuffled_ids(1, seed=1)
    assert ids == get_shuffled_ids(5, seed=1) != get_shuffled_ids(5, seed=2)
    assert sorted(ids) == list(range(5_003))
    assert (
        abs(np.corrcoef(ids, range(5_003))[0, 1]) < 0.05
        and 0.47 < np.mean(np.diff(ids) > 0) < 0.53
    )


def test_heavily_duplicated_row_is_distributed_across_all_shards(spark):
    rows = [(None, None)] * 1_000 + [(n, "same") for n in range(2_000)]
    docs_df = with_conflicting_columns(table(spark, rows))
    sharded_df = shuffle_into_shards(docs_df, 4)
    assert bag(sharded_df.drop("shard", "slot")) == bag(docs_df.drop("shard", "slot"))
    assert_balanced_and_contiguous(records(sharded_df), 4)
    assert (
        max(
            Counter(
                row.shard for row in records(sharded_df) if row.doc_id is None
            ).values()
        )
        < 300
    )


def test_preserves_nested_values_and_timestamps(spark):
    nested = expr(
        "named_struct('tags', map('k', array(id)), 'at', timestamp_seconds(id))"
    )
    df = (
        spark.range(5)
        .withColumn("nested", nested)
        .withColumn("price", lit(1.5).cast("decimal(4,2)"))
    )
    assert (
        shuffle_into_shards(df, 2).orderBy("id").drop("shard", "slot").collect()
        == df.collect()
    )


def test_rows_differing_only_in_nesting_get_distinct_slots(spark):
    def make_variants(n):
        return [
            ([n, None], []),
            ([None, n], []),
            ([n], []),
            ([], [n]),
            ([], [n]),
            (None, [n]),
        ]

    df = table(
        spark,
        [row for n in range(50) for row in make_variants(n)],
        "a array<int>, b array<int>",
    )
    sharded = shuffle_into_shards(df, 3).toArrow()
    assert_balanced_and_contiguous(records(sharded), 3)
    assert bag(sharded.select(["a", "b"])) == bag(df)


@pytest.mark.parametrize("count", [0, 3, 100])
def test_manifest_matches_shard_contents(spark, tmp_path, count):
    texts = [None, "", "é" * 1_000_000, *map(str, range(100))][:count]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    manifest = records(
        shard_manifest(spark, tmp_path, f"{tmp_path}/shards").orderBy("doc_id")
    )
    assert_balanced_and_contiguous(manifest, SHARDS)
    contents = [(text or "").encode() for text in texts]
    assert [(row.size, row.text_crc32) for row in manifest] == [
        (len(c) + 1, zlib.crc32(c)) for c in contents
    ]
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots)
