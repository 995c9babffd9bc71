"""Streaming ingestion and validation of assignment files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from loadaudit.operators.joins import lookup
from loadaudit.plans.intake import FILES, check_new_files, intake_writes
from loadaudit.schemas import ASSIGNMENTS
from loadaudit.sources.campus import Records
from loadaudit.sources.deliveries import number_lines
from loadaudit.sources.store import Append, Write
from loadaudit.streaming.job import StreamJob
from loadaudit.validation.flags import FLAGS, ROW_FLAGS
from loadaudit.validation.rules import ROW_RULES, validate


class ValidatedIntake(StreamJob):
    """Ingests assignment files and applies the row-level rules, in one commit per micro-batch.

    The input is either ``watch_lines`` on a landing directory or a stream of already numbered
    lines. Each file must arrive complete. File names that were already ingested are skipped.
    """

    FINDINGS = "findings"

    def __init__(
        self, spark: SparkSession, location: str, faculty: DataFrame, courses: DataFrame
    ):
        super().__init__(spark, location)
        self._faculty, self._courses = faculty, courses

    def writes(self, batch: DataFrame, batch_id: int) -> Sequence[Write]:
        lines = batch if "line_no" in batch.columns else number_lines(batch)
        checked = check_new_files(self.store, lines, [ASSIGNMENTS])
        records = Records(checked.accepted(ASSIGNMENTS), self._faculty, self._courses)
        findings = validate(records, ROW_RULES, keep=["file_name", "line_no"])
        appends = [*intake_writes(checked), Append(self.FINDINGS, findings)]
        return [self.compacting(write, batch_id) for write in appends]

    def read(self) -> DataFrame:
        """Return each file's loaded and rejected line counts and its number of findings per rule."""
        rule = col("rule_name")
        count_exprs = [
            count_if(rule == FLAGS[flag].name).alias(flag) for flag in ROW_FLAGS
        ]
        counts = self.store.read(self.FINDINGS).groupBy("file_name").agg(*count_exprs)
        files = self.store.read(FILES).select("file_name", "loaded", "rejected")
        return lookup(files, counts, "file_name", "left").fillna(0)
