"""Export the curated tables as import files for an ERP system.

The default layout accepts every curated record. A real ERP system has constraints and rejects an
entire file over one invalid record. Each record is therefore validated against the given layout,
and invalid records go to a rejects file with the reason. Values are never truncated. Records that
reference a rejected record are also rejected, so the files always load in dependency order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from loadaudit.frames import run_in_parallel, with_labels, union_all
from loadaudit.functions.times import (
    format_time_of_day,
    is_valid_period,
    meeting_columns,
    term_number,
)
from loadaudit.operators.joins import lookup
from loadaudit.sources.scratch import checkpoint, staged
from loadaudit.sources.store import Replace, Store

REJECTS = "rejects"
CONTROL_TOTALS = "control_totals"

_MAX_FIELDS = 10_000


@dataclass(frozen=True)
class Field:
    """An import file column with its source SQL expression and constraints."""

    name: str
    source: str
    required: bool = False
    max_length: int | None = None
    refers_to: str | None = None


# Maps file names, in load order, to their fields. The first field is the file's primary key.
Layout = Mapping[str, Sequence[Field]]

# A vendor-neutral layout in which only the primary keys are required.
IMPORT_LAYOUT = {
    "departments": (Field("DEPARTMENT", "department", required=True),),
    "terms": (Field("TERM", "term", required=True), Field("SEQUENCE", "term_number")),
    "people": (
        Field("EMPLOYEE_ID", "faculty_id", required=True),
        Field("GIVEN_NAME", "trim(first_name)"),
        Field("FAMILY_NAME", "trim(last_name)"),
        Field("EMAIL", "lower(trim(email))"),
        Field("DEPARTMENT", "department"),
        Field("JOB_TITLE", "trim(rank)"),
        Field("WORKER_TYPE", "trim(employee_type)"),
        Field("LOCATION", "trim(campus)"),
        Field("MAX_WEEKLY_HOURS", "max_load_hours_per_week"),
    ),
    "courses": (
        Field("COURSE_ID", "course_code", required=True),
        Field("TITLE", "trim(course_name)"),
        Field("DEPARTMENT", "department"),
        Field("CREDITS", "credits"),
        Field("CONTACT_HOURS", "contact_hours_per_week"),
        Field("INSTRUCTION_MODE", "delivery_mode"),
    ),
    "sections": (
        Field("SECTION_ID", "section_id", required=True),
        Field("COURSE_ID", "course_code"),
        Field("TERM", "term"),
        Field("EMPLOYEE_ID", "faculty_id"),
        Field("WEEKLY_HOURS", "hours"),
        Field("START_DATE", "if(is_dated, to_date(start_date), null)"),
        Field("END_DATE", "if(is_dated, to_date(end_date), null)"),
        Field("MEETING_DAYS", "array_join(weekdays, ' ')"),
        Field("START_TIME", "nvl2(weekdays, start_time, null)"),
        Field("END_TIME", "nvl2(weekdays, end_time, null)"),
    ),
}


def parse_layout(field_specs: DataFrame) -> Layout:
    """Build a layout from an ERP system's table of field specifications."""
    spec_rows = field_specs.orderBy("field_id").limit(_MAX_FIELDS + 1).collect()
    if len(spec_rows) > _MAX_FIELDS:
        raise ValueError(f"A layout cannot have more than {_MAX_FIELDS} fields")
    fields_by_file: dict[str, list[Field]] = {name: [] for name in IMPORT_LAYOUT}
    for row in spec_rows:
        if row.file_name not in fields_by_file:
            raise ValueError(
                f"There is nothing to fill the file {row.file_name!r} with"
            )
        quoted_col = "`{}`".format(row.source_column.replace("`", "``"))
        field = Field(
            row.field_name, quoted_col, row.required, row.max_length, row.refers_to
        )
        fields_by_file[row.file_name].append(field)
    return {name: fields for name, fields in fields_by_file.items() if fields}


def export_import_files(
    store: Store,
    sections: DataFrame,
    people: DataFrame,
    courses: DataFrame,
    layout: Layout = IMPORT_LAYOUT,
) -> DataFrame:
    """Write the import files and rejected records as CSV, and return the control totals.

    The totals are computed from the written files. ``key_checksum`` is the sum of the CRC-32 of the
    exported keys, which the target system can use to reconcile its load.
    """
    curated = run_in_parallel(
        *(partial(checkpoint, table) for table in (sections, people, courses))
    )
    sources = _build_source_tables(*curated)
    accepted: dict[str, DataFrame] = {}
    rejected_dfs = []
    for name, fields in layout.items():
        validated = _validate_rows(sources[name], fields, accepted)
        accepted[name] = validated.filter(isnull("reason")).drop("reason")
        rejected = validated.filter(isnotnull("reason")).select(
            fields[0].name, "reason"
        )
        rejected_dfs.append(
            with_labels(rejected.toDF("record_key", "reason"), import_file=name)
        )
    outputs = accepted | {REJECTS: union_all(rejected_dfs)}
    store.commit(*(Replace(name, rows, as_csv=True) for name, rows in outputs.items()))
    store.commit(
        Replace(CONTROL_TOTALS, _compute_control_totals(store, layout), as_csv=True)
    )
    return store.read(CONTROL_TOTALS)


def _build_source_tables(
    sections: DataFrame, people: DataFrame, courses: DataFrame
) -> dict[str, DataFrame]:
    """Build the source table for each import file, with the columns that a layout can reference."""
    departments = people.select("department").union(courses.select("department"))
    terms = sections.select("term").union(courses.select("term")).dropna().distinct()
    timetable = sections.withColumns(meeting_columns()).withColumns(
        {
            "is_dated": is_valid_period(),
            "start_time": format_time_of_day("start_minute"),
            "end_time": format_time_of_day("end_minute"),
        }
    )
    return {
        "departments": departments.dropna().distinct(),
        "terms": terms.withColumn("term_number", term_number("term")),
        "people": people,
        "courses": courses,
        "sections": timetable,
    }


def _validate_rows(
    rows: DataFrame, fields: Sequence[Field], accepted: Mapping[str, DataFrame]
) -> DataFrame:
    """Project rows to the file's layout and add the first rejection ``reason``, or null if valid."""
    records = rows.select(*(expr(field.source).alias(field.name) for field in fields))
    reject_reasons = [lit(None).cast("string")]
    for field in fields:
        length = coalesce(F.length(col(field.name).cast("string")), lit(0))
        if field.required:
            reject_reasons.append(when(length == 0, f"{field.name} is missing"))
        if field.max_length is not None:
            reject_reasons.append(
                when(length > field.max_length, f"{field.name} is too long")
            )
        if field.refers_to:
            parent = accepted[field.refers_to]
            match_col = f"_found_{field.name}"
            parent_keys = parent.select(parent.columns[0], lit(True)).toDF(
                field.name, match_col
            )
            records = lookup(records, parent_keys, field.name, "left")
            is_orphan = (length > 0) & isnull(match_col)
            reject_reasons.append(
                when(is_orphan, f"{field.name} is not in {field.refers_to}")
            )
    field_names = [field.name for field in fields]
    validated = records.select(*field_names, coalesce(*reject_reasons).alias("reason"))
    # Without a join, recomputing the checks is cheaper than staging another copy of the records.
    return staged(validated) if any(field.refers_to for field in fields) else validated


def _compute_control_totals(store: Store, layout: Layout) -> DataFrame:
    def compute_file_totals(name: str, key_col: str) -> DataFrame:
        checksum = coalesce(F.sum(crc32(key_col).cast("decimal(20,0)")), lit(0))
        file_totals = store.read(name).agg(
            count("*").alias("exported"), checksum.alias("key_checksum")
        )
        return with_labels(file_totals, import_file=name)

    export_totals = union_all(
        compute_file_totals(name, fields[0].name) for name, fields in layout.items()
    )
    reject_counts = (
        store.read(REJECTS).groupBy("import_file").agg(count("*").alias("rejected"))
    )
    control_totals = lookup(export_totals, reject_counts, "import_file", "left").fillna(
        0, ["rejected"]
    )
    return control_totals.select("import_file", "exported", "rejected", "key_checksum")
