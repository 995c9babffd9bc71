"""Checks on weekly section meetings. Sections with a free-text meeting pattern are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    to_date,
)

from loadaudit.functions.times import is_valid_period, meeting_columns
from loadaudit.operators.joins import lookup
from loadaudit.operators.pairs import overlap_join
from loadaudit.sources.scratch import checkpoint


def meeting_clashes(sections: DataFrame) -> DataFrame:
    """Find section pairs that double-book a faculty member, with the clash count and first date.

    Dates are counted arithmetically rather than enumerated, so a section that runs for decades
    costs no more than one that runs for a week.
    """
    meetings = checkpoint(
        sections.withColumns(meeting_columns())
        .filter(is_valid_period() & isnotnull("weekdays"))
        .select(
            "faculty_id",
            col("section_id").alias("section"),
            to_date("start_date").alias("start"),
            date_add(to_date("end_date"), 1).alias("end"),
            "weekdays",
            "start_minute",
            "end_minute",
        )
    )
    times_overlap = expr(
        "a_start_minute < b_end_minute AND b_start_minute < a_end_minute AND a_section < b_section"
    )
    last_day = date_sub(least("a_end", "b_end"), 1)
    num_weeks = floor(datediff(last_day, "first_date") / 7) + 1
    return (
        overlap_join(meetings, meetings, ["faculty_id"], times_overlap)
        .withColumn("weekday", explode(array_intersect("a_weekdays", "b_weekdays")))
        .withColumn(
            "first_date", expr("next_day(greatest(a_start, b_start) - 1, weekday)")
        )
        .filter(col("first_date") <= last_day)
        .groupBy("faculty_id", "a_section", "b_section")
        .agg(
            F.sum(num_weeks).alias("clash_days"),
            F.min("first_date").alias("first_clash"),
        )
    )


def find_meetings_outside_availability(
    sections: DataFrame, slots: DataFrame
) -> DataFrame:
    """Return each section and weekday not fully covered by the faculty member's availability slots."""

    def add_overlap_minutes(total: Column, slot: Column) -> Column:
        overlap = least("end_minute", slot["end_minute"]) - greatest(
            "start_minute", slot["start_minute"]
        )
        return total + greatest(overlap, lit(0))

    # Merged slots are never adjacent or overlapping, so each day's list has at most 720 entries.
    daily_slots = slots.groupBy("faculty_id", "day").agg(
        collect_list(struct("start_minute", "end_minute")).alias("slots")
    )
    meetings = sections.withColumns(meeting_columns()).withColumn(
        "day", explode("weekdays")
    )
    duration = col("end_minute") - col("start_minute")
    covered_minutes = coalesce(aggregate("slots", lit(0), add_overlap_minutes), lit(0))
    return (
        lookup(meetings, daily_slots, ["faculty_id", "day"], "left")
        .select(
            "section_id",
            "day",
            "faculty_id",
            duration.alias("meeting_minutes"),
            (duration - covered_minutes).alias("uncovered_minutes"),
        )
        .filter("uncovered_minutes > 0")
    )
