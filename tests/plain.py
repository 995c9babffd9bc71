"""Plain Python reference implementation of curation. Reads the raw files and shares no code with the library."""

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from types import SimpleNamespace

import pyarrow.parquet as pq

_DAY = "(?:MON|TUE|WED|THU|FRI|SAT|SUN)"
_TIME = "([01][0-9]|2[0-3]):([0-5][0-9])"


def clean(text):
    return (text or "").strip(" ").upper() or None


def parse_reference_hours(text):
    if re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *", text or ""):
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return 0


def parse_reference_meetings(pattern):
    match = re.fullmatch(f"({_DAY}(?:/{_DAY})*) {_TIME}-{_TIME}", clean(pattern) or "")
    if not match:
        return []
    start, end = (60 * int(match[group]) + int(match[group + 1]) for group in (2, 4))
    days = match[1].split("/") if start < end else []
    return [
        SimpleNamespace(day=day, start_minute=start, end_minute=end) for day in days
    ]


class ReferenceCampus:
    def __init__(self, folder):
        self._folder = folder
        self._faculty = self._by_key("campus_faculty", "faculty_id")
        self._courses = self._by_key("campus_courses", "course_code")
        self.allowed = {
            tuple(map(clean, pair.values()))
            for pair in self._read("department_allowlist")
        }
        self.people = {
            key: SimpleNamespace(
                **rows[0] | {"department": clean(rows[0]["department"])}
            )
            for key, rows in self._faculty.items()
            if key
        }

    def sections(self, with_allowlist=False):
        """Yield each curated section with its course's ``department`` and its weekly ``meetings``."""
        for section_id, (row, *_) in self._by_key(
            "campus_sections_assignments", "section_id"
        ).items():
            keys = {
                name: clean(row[name])
                for name in ("section_id", "faculty_id", "course_code", "term")
            }
            faculty_id, hours = keys["faculty_id"], parse_reference_hours(
                row["scheduled_hours_per_week"]
            )
            course_rows = (
                []
                if row["course_code"] is None
                else self._courses[keys["course_code"] or ""]
            )
            cross_dept_pairs = {
                (faculty_dept, course_dept)
                for faculty_dept in (
                    clean(record["department"]) for record in self._faculty[faculty_id]
                )
                for course_dept in (
                    clean(record["department"]) for record in course_rows
                )
                if faculty_dept and course_dept and faculty_dept != course_dept
            }
            disallowed_pairs = (
                cross_dept_pairs - self.allowed if with_allowlist else cross_dept_pairs
            )
            if (
                section_id
                and faculty_id in self.people
                and 0 < hours <= 168
                and not disallowed_pairs
            ):
                department = (
                    clean(course_rows[0]["department"])
                    if course_rows and keys["course_code"]
                    else None
                )
                meetings = parse_reference_meetings(row["meeting_pattern"])
                yield SimpleNamespace(
                    **row | keys, hours=hours, department=department, meetings=meetings
                )

    def _read(self, table):
        return pq.read_table(f"{self._folder}/{table}.parquet").to_pylist()

    def _by_key(self, table, key):
        """Group rows by trimmed, uppercased key, sorting each group by the remaining columns."""

        def sort_key(row):
            return [
                (value is None, value) for name, value in row.items() if name != key
            ]

        groups = defaultdict(list)
        for row in sorted(self._read(table), key=sort_key):
            if row[key] is not None:
                groups[clean(row[key]) or ""].append(row)
        return groups
