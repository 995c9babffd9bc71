"""Test the table store, scratch space and CSV I/O. The adversarial strings are synthetic test data."""

import csv
import random
from collections import Counter
from datetime import datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col
from pyspark.sql.types import ArrayType

from loadaudit.frames import literal_table
from loadaudit.schemas import AVAILABILITY, COURSES, LONG, TEXT, TIMESTAMP, columns
from loadaudit.sources.campus import Campus
from loadaudit.sources.csv_files import export_csv, read_export
from loadaudit.sources.scratch import get_shared_folder, short_lived_staging, staged
from loadaudit.sources.store import Append, Clear, Replace, Store
from tests.campuses import DST_GAP_TIMESTAMP
from tests.compare import bag

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


def test_store_appends_replaces_and_clears_tables(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.commit(
        Append("a", spark.range(2)), Replace("b", spark.range(3)), step=1, kept=True
    )
    snapshot_df = store.read("b")
    store.commit(Append("a", spark.range(1)), Replace("b", spark.range(1)), step=2)
    store.commit(Clear("c", columns(id=LONG)))

    reopened = Store(spark, tmp_path)
    assert (reopened.version, reopened.notes) == (3, {"step": 2, "kept": True})
    assert [bag(reopened.read(name)) for name in "abc"] == [
        {(0,): 2, (1,): 1},
        {(0,): 1},
        {},
    ]
    assert snapshot_df.count() == 3


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.commit(Replace("a", spark.range(2)))
    failing_df = spark.range(5).filter(assert_true(col("id") < 4).isNull())
    with pytest.raises(SPARK_EXCEPTIONS):
        store.commit(Replace("a", spark.range(9)), Append("b", failing_df), step=2)
    for reader in (store, Store(spark, tmp_path)):
        assert (reader.tables, reader.notes, reader.read("a").count()) == (["a"], {}, 2)


def test_rejects_commit_from_stale_writer(spark, tmp_path):
    writer = Store(spark, tmp_path)
    stale_writer = Store(spark, tmp_path)
    writer.commit(winner=1)
    with pytest.raises(FileExistsError):
        stale_writer.commit(winner=2)
    assert Store(spark, tmp_path).notes == {"winner": 1}


def test_finds_latest_version_after_old_manifests_expire(spark, tmp_path):
    for version in range(19):
        store = Store(spark, tmp_path)
        assert store.version == version
        store.commit()
    for manifest in sorted(tmp_path.glob("manifests/*.json"))[:-1]:
        manifest.unlink()
    assert Store(spark, tmp_path).version == 19


def test_rejects_writes_that_would_lose_data(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(ValueError, match="only once"):
        store.commit(Append("a", spark.range(1)), Append("a", spark.range(2)))
    store.commit(Append("a", spark.range(1)))
    with pytest.raises(PySparkException):
        store.commit(Append("a", spark.range(1).toDF("other")))


def test_partitioned_table_preserves_values_and_prunes_partitions(spark, tmp_path):
    terms = [
        ("FALL 2023",),
        ("2023",),
        ("",),
        (None,),
        ("__HIVE_DEFAULT_PARTITION__",),
        ("é/" * 300,),
    ]
    store = Store(spark, tmp_path)
    store.commit(
        Replace("a", literal_table(spark, terms, columns(term=TEXT)), folders_by="term")
    )
    assert bag(store.read("a")) == Counter(terms)
    assert bag(store.read("a", only=["FALL 2023", "2023", "NO SUCH TERM"])) == Counter(
        terms[:2]
    )
    assert len(list(Path(store.paths("a")[0]).glob("term_folder=*"))) == len(terms)


def test_write_sorts_within_partitions_and_handles_partition_column_name_collision(
    spark, tmp_path
):
    df = spark.range(9, -1, -1, 1).selectExpr(
        "id", "id % 2 AS side", "'own' AS side_folder"
    )
    store = Store(spark, tmp_path)
    store.commit(Replace("a", df, folders_by="side", in_order_of="id"))
    assert store.read("a", only=["1"]).collect() == [
        (n, 1, "own") for n in (1, 3, 5, 7, 9)
    ]


def test_staging_writes_to_configured_shared_folder(spark):
    files = staged(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in uri for uri in files
    )


def test_short_lived_staging_removes_only_its_own_tables(spark):
    def files_exist(df):
        return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())

    outer_df = staged(spark.range(3))
    with short_lived_staging():
        inner_df = staged(outer_df)
        assert files_exist(inner_df)
    assert (
        files_exist(outer_df),
        files_exist(inner_df),
        files_exist(staged(outer_df)),
    ) == (True, False, True)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_csv_export_round_trips_losslessly(spark, tmp_path):
    chars = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "N",
        "é",
        "#",
        "\0",
        "\N{BYTE ORDER MARK}",
        "",
    ]
    texts = [None, "null", "x" * 70_000, *map("".join, product(chars, repeat=3))]
    timestamps = [
        None,
        DST_GAP_TIMESTAMP,
        datetime(1, 1, 1),
        datetime(1582, 10, 10),
        datetime.max,
    ]
    rng = random.Random(1)
    rows = [(text, rng.choice(timestamps), [text], rng.choice(texts)) for text in texts]
    schema = columns(first=TEXT, at=TIMESTAMP, tags=ArrayType(TEXT), last=TEXT)
    df = literal_table(spark, [*rows, (None, None, None, None)], schema)
    export_csv(df, str(tmp_path / "out"))
    assert bag(read_export(spark, str(tmp_path / "out"), schema)) == bag(df)


def test_exported_files_have_headers_and_respect_row_limit(spark, tmp_path):
    rows = [
        (department, f'say "{n}",\nplease')
        for n in range(10)
        for department in ("A/B", None)
    ]
    df = literal_table(spark, rows, columns(department=TEXT, note=TEXT))
    export_csv(df, str(tmp_path / "out"), folders_by="department", lines_per_file=4)
    exported_rows = []
    for path in tmp_path.glob("out/department_folder=*/*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        assert header == ["department", "note"]
        assert (
            len(data_rows) <= 3
            and len({department for department, _ in data_rows}) == 1
        )
        exported_rows += [(department or None, note) for department, note in data_rows]
    assert Counter(exported_rows) == Counter(rows)


def test_export_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep me")
    with pytest.raises(PySparkException):
        export_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious.txt").exists()


def test_reads_input_tables_from_csv(spark, tmp_path):
    (tmp_path / "campus_courses.csv").write_text(
        f'{COURSES.header}\n c1 ,"Tides, ""II""",,3,,,\\\n'
    )
    (tmp_path / "campus_faculty_availability.csv").write_text(
        "Day,FacultyID,Start,End\nMon,F1,9,10\n"
    )
    campus = Campus(spark, tmp_path)
    assert bag(campus.courses) == {
        (" c1 ", 'Tides, "II"', None, 3, None, None, "\\"): 1
    }
    assert campus.availability.columns == AVAILABILITY.columns
    with pytest.raises(SPARK_EXCEPTIONS):
        campus.availability.collect()
