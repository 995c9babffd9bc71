"""Test that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import os
import zlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from loadaudit.curation.changes import AssignmentTable
from loadaudit.schemas import (
    ASSIGNMENTS,
    CHANGES,
    CLOSURES,
    FACULTY,
    INTAKE_LINES,
    ISSUE_LOG,
)
from loadaudit.session import STREAM_STATE_DEFAULTS
from loadaudit.sources.buckets import BucketedTable
from loadaudit.sources.campus import Campus
from loadaudit.sources.files import Folder
from loadaudit.sources.store import Append, Store
from loadaudit.streaming.assignments import DuplicateSections, TermOverloads
from loadaudit.streaming.job import MergeOnReadTable
from tests.campuses import assignment, person, write_table
from tests.compare import bag, make_dataframe

STREAM_SOURCE_TABLES = {
    "stream_row_rules": [ASSIGNMENTS],
    "stream_overload": [ASSIGNMENTS],
    "stream_duplicate_sections": [ASSIGNMENTS],
    "stream_time_overlap": [ASSIGNMENTS],
    "stream_changes_load": [CHANGES],
    "stream_issue_counts": [ISSUE_LOG],
    "stream_issue_closures": [ISSUE_LOG, CLOSURES],
    "stream_intake_validation": [INTAKE_LINES],
}


def write_input_batch(input_dir, table, batch_id, rows):
    write_table(
        input_dir / f"{table.name}.parquet" / f"{batch_id}.parquet", table, rows
    )


def get_batch_rows(table, rows, batch_id):
    if table is INTAKE_LINES:
        return [row for row in rows if zlib.crc32(row[0].encode()) % 3 == batch_id]
    return rows[batch_id::3]


def fail_at_batch_commit(monkeypatch, after_commit):
    """Inject a stream failure immediately before or after a micro-batch is committed."""
    original_publish = Folder.publish_text

    def publish_with_failure(folder, name, text):
        if after_commit or "batch_id" not in text:
            original_publish(folder, name, text)
        if "batch_id" in text:
            raise ConnectionError("stopped by the test")

    monkeypatch.setattr(Folder, "publish_text", publish_with_failure)


def test_overload_clears_when_total_drops_to_cap(spark, tmp_path):
    job = TermOverloads(
        spark, tmp_path / "job", make_dataframe(spark, FACULTY, [person("F1", cap=10)])
    )
    (tmp_path / f"{ASSIGNMENTS.name}.parquet").mkdir()
    stream = Campus(spark, tmp_path).stream(ASSIGNMENTS)
    assert job.catch_up(stream).isEmpty()
    write_input_batch(tmp_path, ASSIGNMENTS, 0, [assignment("S1", "F1", hours="11")])
    assert bag(job.catch_up(stream)) == {("F1", "FALL 2023", 11, 10): 1}
    write_input_batch(tmp_path, ASSIGNMENTS, 1, [assignment("S2", " f1", hours="-1")])
    assert job.catch_up(stream).isEmpty()


def test_processes_files_with_old_modification_times(spark, tmp_path):
    job = DuplicateSections(spark, tmp_path / "job")
    write_input_batch(tmp_path, ASSIGNMENTS, 0, [assignment("S1", "F1")])
    stream = Campus(spark, tmp_path).stream(ASSIGNMENTS)
    assert job.catch_up(stream).isEmpty()
    write_input_batch(tmp_path, ASSIGNMENTS, 1, [assignment("s1 ", "F2")])
    os.utime(tmp_path / f"{ASSIGNMENTS.name}.parquet" / "1.parquet", (10**9, 10**9))
    assert bag(job.catch_up(stream)) == {("S1", 2): 1}


def test_merge_on_read_compaction_preserves_results(spark, tmp_path):
    def sum_counts(df):
        return df.groupBy("id").agg(F.sum("count").alias("count"))

    table = MergeOnReadTable(Store(spark, tmp_path), "counts", sum_counts, max_parts=2)
    for batch_size in range(1, 6):
        table.store.commit(table.write(spark.range(batch_size).groupBy("id").count()))
        assert len(table.store.paths("counts")) <= 2
        assert set(bag(table.read())) == {
            (key, batch_size - key) for key in range(batch_size)
        }


def test_compaction_bounds_directory_count_and_preserves_rows(spark, tmp_path):
    job = DuplicateSections(spark, tmp_path)
    store = job.store
    bucketed_table = BucketedTable(job.store, "by_key", col("id") % 2)
    for batch_id in range(21):
        batch_df = spark.range(batch_id, batch_id + 1, numPartitions=1)
        store.commit(
            job.compacting(Append("plain", batch_df), batch_id),
            bucketed_table.appending(batch_df),
        )
        assert (
            len(store.paths("plain")) <= 6
            and max(map(len, store.splits("by_key").values())) <= 4
        )
    assert bag(store.read("plain")) == bag(store.read("by_key")) == bag(spark.range(21))
    assert bag(bucketed_table.read(bucketed_table.buckets_of(spark.range(1)))) == bag(
        spark.range(0, 21, 2)
    )


def test_state_store_defaults_to_rocksdb(spark, tmp_path):
    session = spark.newSession()
    for key in STREAM_STATE_DEFAULTS:
        session.conf.unset(key)
    write_input_batch(tmp_path, ASSIGNMENTS, 0, [assignment("S1", "F1")])
    DuplicateSections(session, tmp_path / "job").catch_up(
        Campus(session, tmp_path).stream(ASSIGNMENTS)
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job/checkpoint/offsets/0").read_text()
    )
    assert [session.conf.get(key, None) for key in STREAM_STATE_DEFAULTS] == [
        None,
        None,
    ]
