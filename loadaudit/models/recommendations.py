"""Recommend new courses for a person to teach, based on what their closest peers teach.

Peers are found by label propagation on the bipartite person-course graph. This takes a few joins
over the teaching history and never generates person-person or course-course pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    isnull,
    lit,
    min_by,
    posexplode,
    sort_array,
    sqrt,
    struct,
)

from loadaudit.functions.text import matches_filter
from loadaudit.operators.groups import first_per_key, top_per_key
from loadaudit.operators.joins import lookup, repeat_rows, sparse_lookup
from loadaudit.operators.ordered import SUM, OrderedGroups
from loadaudit.session import BROADCAST_ROWS, threshold
from loadaudit.sources.scratch import checkpoint, staged

_PROPAGATION_PASSES = 2
# Maximum number of taught courses per person to collect into a single array.
_SHORT_REPERTOIRE = 40
_CIRCLE = ("remoteness", "circle")
_PLACE = (*_CIRCLE, "rank")


def recommend_courses(
    sections: DataFrame,
    people: DataFrame,
    courses: DataFrame,
    held_out_term: str | None = None,
    top_n: int = 5,
) -> DataFrame:
    """Return the top courses for each past instructor, among those that only others have taught.

    Each person belongs to three cohorts: their peer group, their department and the whole campus.
    Courses with the most instructors in the closest cohort rank first, and broader cohorts fill any
    remaining slots. Sections in ``held_out_term`` are excluded from training.
    """
    is_held_out = matches_filter("term", [held_out_term] if held_out_term else [])
    training_sections = lookup(
        sections.filter(isnull("term") | ~is_held_out), courses, "course_code", "semi"
    )
    taught = staged(
        training_sections.groupBy("faculty_id", "course_code").agg(
            count("*").alias("sections")
        )
    )

    course_counts = taught.groupBy("faculty_id").agg(count("*").alias("repertoire"))
    members = checkpoint(
        _assign_peer_groups(taught)
        .join(course_counts, "faculty_id")
        .join(people.select("faculty_id", "department"), "faculty_id", "left")
    )
    rankings = _rank_courses_by_cohort(taught, members)
    hot_members = staged(members.filter(col("repertoire") > _SHORT_REPERTOIRE))
    if hot_members.isEmpty():
        return _recommend_from_arrays(members, taught, rankings, top_n)
    regular_rows, hot_rows = (
        sparse_lookup(taught, hot_members, ["faculty_id"], how)
        for how in ("anti", "semi")
    )
    regular_recommendations = _recommend_from_arrays(
        members, regular_rows, rankings, top_n
    )
    return regular_recommendations.unionByName(
        _recommend_from_rank_rows(hot_members, hot_rows, rankings, top_n)
    )


def _explode_cohorts() -> Column:
    """Explode each member into one row per cohort."""
    return posexplode(array("label", "department", lit(""))).alias(*_CIRCLE)


def _recommend_from_arrays(
    members: DataFrame, taught: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Recommend courses for the people in ``taught``, whose course lists are small enough for one array each."""
    max_rank = _SHORT_REPERTOIRE + top_n
    sorted_codes = sort_array(collect_list(struct("rank", "course_code")))[
        "course_code"
    ]
    top_courses = staged(
        rankings.filter(col("rank") <= max_rank)
        .groupBy(*_CIRCLE)
        .agg(sorted_codes.alias("head"))
    )
    peers, departments, campus = (
        top_courses.filter(col("remoteness") == n).drop("remoteness") for n in range(3)
    )
    if departments.count() * max_rank <= threshold(
        rankings.sparkSession, BROADCAST_ROWS
    ):
        departments = broadcast(departments)
    campus_codes = [code for row in campus.take(1) for code in row["head"]]

    def fill_slots(ranked_codes: Column) -> Column:
        candidates = concat("best", coalesce(ranked_codes, array()))
        return F.slice(array_except(candidates, "known"), 1, top_n)

    taught_lists = taught.groupBy("faculty_id").agg(
        collect_list("course_code").alias("known")
    )
    member_lists = members.join(taught_lists, "faculty_id").withColumn(
        "best", array().cast("array<string>")
    )
    for join_key, ranking in (("label", peers), ("department", departments)):
        member_lists = lookup(
            member_lists,
            ranking.withColumnRenamed("circle", join_key),
            join_key,
            "left",
        )
        member_lists = member_lists.withColumn("best", fill_slots(col("head"))).drop(
            "head"
        )
    exploded = member_lists.select(
        "faculty_id",
        posexplode(fill_slots(lit(campus_codes))).alias("at", "course_code"),
    )
    return exploded.select(
        "faculty_id", (col("at") + 1).alias("position"), "course_code"
    )


def _recommend_from_rank_rows(
    members: DataFrame, taught: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Recommend courses for people with any number of taught courses, using one row per cohort rank."""
    # For someone who has taught k courses, the first k + top_n entries of each ranking are sufficient.
    member_cohorts = members.select("faculty_id", "repertoire", _explode_cohorts())
    candidates = _lookup_ranked_courses(
        repeat_rows(member_cohorts, col("repertoire") + top_n, "rank"), rankings
    )
    # Already taught courses get remoteness -1, so they take precedence and are then filtered out.
    new_courses = (
        candidates.unionByName(
            taught.withColumn("remoteness", lit(-1)), allowMissingColumns=True
        )
        .groupBy("faculty_id", "course_code")
        .agg(
            F.min("remoteness").alias("remoteness"),
            min_by("rank", "remoteness").alias("rank"),
        )
        .filter("remoteness >= 0")
    )
    recommendations = top_per_key(
        new_courses, ["faculty_id"], ["remoteness", "rank"], top_n
    )
    return recommendations.select("faculty_id", "position", "course_code")


def _lookup_ranked_courses(probes: DataFrame, rankings: DataFrame) -> DataFrame:
    """Look up the course for each requested cohort and rank.

    The join is skewed because everyone requests the top ranks of the same few department and campus
    rankings. Those ranks are broadcast, up to the row threshold, and only the rest use a shuffle join.
    """
    is_broad_cohort = col("remoteness") > 0
    num_broad_cohorts = rankings.filter(is_broad_cohort & (col("rank") == 1)).count()
    max_broadcast_rank = threshold(rankings.sparkSession, BROADCAST_ROWS) // max(
        num_broad_cohorts, 1
    )
    use_broadcast = is_broad_cohort & (col("rank") <= max_broadcast_rank)
    broadcast_matches = lookup(
        probes.filter(use_broadcast), broadcast(rankings.filter(use_broadcast)), _PLACE
    )
    return broadcast_matches.unionByName(
        lookup(probes.filter(~use_broadcast), rankings.filter(~use_broadcast), _PLACE)
    )


def _rank_courses_by_cohort(taught: DataFrame, members: DataFrame) -> DataFrame:
    """Assign each course a ``rank`` within each cohort, by descending instructor count."""
    negated_count = (-count("*")).alias("rarity")
    cohort_courses = lookup(taught, members, "faculty_id").select(
        "course_code", _explode_cohorts()
    )
    counts = cohort_courses.groupBy(*_CIRCLE, "course_code").agg(negated_count)
    ordered_groups = OrderedGroups.of(
        checkpoint(counts), _CIRCLE, ["rarity", "course_code"]
    )
    return staged(ordered_groups.through("rank", SUM, lit(1)).rows().drop("rarity"))


def _assign_peer_groups(taught: DataFrame) -> DataFrame:
    """Assign each person a peer group ``label`` by label propagation over shared courses.

    Courses with many instructors are a weak similarity signal, so their edges are down-weighted.
    """
    instructor_counts = taught.groupBy("course_code").count()
    weight = (col("sections") / sqrt("count")).cast("decimal(20,8)")
    edges = staged(
        lookup(taught, instructor_counts, "course_code").withColumn("weight", weight)
    )

    def select_top_label(label_weights: DataFrame, key: str) -> DataFrame:
        return first_per_key(label_weights, [key], [desc("weight"), "label"]).select(
            key, "label"
        )

    def propagate_labels(labelled_edges: DataFrame, key: str) -> DataFrame:
        return select_top_label(
            labelled_edges.groupBy(key, "label").agg(F.sum("weight").alias("weight")),
            key,
        )

    faculty_labels = select_top_label(
        edges.withColumn("label", col("course_code")), "faculty_id"
    )
    for _ in range(_PROPAGATION_PASSES):
        course_labels = propagate_labels(
            lookup(edges, faculty_labels, "faculty_id"), "course_code"
        )
        faculty_labels = propagate_labels(
            lookup(edges, course_labels, "course_code"), "faculty_id"
        )
    return faculty_labels
