"""Workload drill-down report, from term totals to individual sections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, grouping, lit, when

from loadaudit.frames import with_labels
from loadaudit.functions.hours import TOTAL_TYPE, load_colour, total_hours
from loadaudit.operators.joins import lookup
from loadaudit.reports.loads import workload_rollup_aggregates, workload_aggregates
from loadaudit.schemas import CAP

# Maps each level to the grouping column that it adds to the previous levels.
LEVELS = {
    "term": "term",
    "department": "department",
    "course": "course_code",
    "person": "faculty_id",
    "section": "section_id",
}


def drill_down(
    sections: DataFrame, term_sections: DataFrame, people: DataFrame, courses: DataFrame
) -> DataFrame:
    """Aggregate section counts, hours and distinct faculty at each of the five ``LEVELS``.

    The department comes from the course. Person-level rows also include ``term_hours`` and its
    status colour, computed over all of ``term_sections`` so that filtering ``sections`` cannot
    hide an overload.
    """
    keys = list(LEVELS.values())
    with_department = lookup(
        sections, courses.select("course_code", "department"), "course_code", "left"
    )
    by_person = with_department.groupBy(*keys[:4]).agg(*workload_aggregates())

    level = when(grouping("department") == 1, "term").when(
        grouping("course_code") == 1, "department"
    )
    rollups = by_person.groupingSets([keys[:1], keys[:2], keys[:3]], *keys[:3]).agg(
        level.otherwise("course").alias("level"),
        *workload_rollup_aggregates(),
        count_distinct("faculty_id").alias("faculty"),
    )

    term_loads = term_sections.groupBy("faculty_id", "term").agg(
        total_hours().alias("term_hours")
    )
    load_status = lookup(
        term_loads, people.select("faculty_id", CAP), "faculty_id", "left"
    )
    load_status = load_status.select(
        *term_loads.columns, load_colour("term_hours", CAP).alias("status")
    )
    one = lit(1).cast("long")
    person_rows = lookup(
        by_person, load_status, ["faculty_id", "term"], nulls_match=True
    ).withColumn("faculty", one)
    section_rows = with_department.withColumns(
        {"sections": one, "hours": col("hours").cast(TOTAL_TYPE), "faculty": one}
    )
    return (
        rollups.unionByName(
            with_labels(person_rows, level="person"), allowMissingColumns=True
        )
        .unionByName(
            with_labels(section_rows, level="section"), allowMissingColumns=True
        )
        .select("level", *keys, "sections", "hours", "faculty", "term_hours", "status")
    )
