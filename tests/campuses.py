"""Campus tables for tests. All faculty, courses and data quality issues are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from loadaudit.schemas import (
    ALLOWLIST,
    ASSIGNMENTS,
    AVAILABILITY,
    CHANGES,
    CLOSURES,
    COURSES,
    ENTITIES,
    FACULTY,
    INTAKE_LINES,
    ISSUE_LOG,
    TABLES,
)

# A local time that does not exist in the test session's time zone (daylight saving gap).
DST_GAP_TIMESTAMP = datetime(2023, 3, 12, 2, 30, 59, 999_999)


def assignment(
    section_id,
    faculty_id,
    course_code="P1",
    hours="4",
    start=None,
    end=None,
    **overrides,
):
    term = overrides.get("term", "Fall 2023")
    pattern = overrides.get("pattern")
    return section_id, faculty_id, course_code, term, pattern, hours, start, end


def person(faculty_id, department="Physics", cap=10, name=None, email=None):
    return faculty_id, None, name, name, department, None, None, None, cap, email


def course(code, department="Physics", name="A course"):
    return code, name, department, 3, 3, None, None


def write_table(path, table, rows):
    path = Path(path)
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)


def write_campus(folder, rows_by_table):
    """Write every campus table to Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table in TABLES:
        write_table(
            Path(folder) / f"{table.name}.parquet", table, rows_by_table.get(table, [])
        )
    return str(folder)


def generate_dirty_tables(seed=0):
    """Generate a small campus dataset with frequent ID collisions and data quality issues of every kind."""
    gen = _DirtyDataGenerator(seed)
    return {
        ASSIGNMENTS: gen.with_copies([gen.assignment() for _ in range(420)]),
        FACULTY: gen.with_copies([gen.person() for _ in range(50)]),
        COURSES: gen.with_copies([gen.course() for _ in range(24)]),
        AVAILABILITY: gen.with_copies([gen.slot() for _ in range(260)]),
        ALLOWLIST: gen.with_copies(
            [(gen.department(), gen.department(1)) for _ in range(4)]
        ),
        ISSUE_LOG: [gen.issue(issue_id) for issue_id in range(3, 900, 3)],
        CLOSURES: gen.with_copies(
            [gen.closure(closure_id) for closure_id in range(300)]
        ),
        CHANGES: gen.with_copies([gen.change(change_id) for change_id in range(160)]),
        INTAKE_LINES: gen.deliveries(),
    }


class _DirtyDataGenerator(random.Random):
    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 6 + 1)
        self.shuffle(rows)
        return rows

    def mostly(self, default, *edge_cases):
        return default if self.random() < 0.85 else self.choice(edge_cases)

    def typed(self, text):
        variants = (f" {text}", f"{text}  ", text.lower(), text.upper(), f"{text}\t")
        return self.mostly(text, *variants, *variants[:3], None, "", "  ")

    def section_id(self):
        return self.typed(
            self.mostly(f"S{self.randrange(500)}", "S1|S2", "É7", "Ｓ9", "𝐒9")
        )

    def faculty_id(self):
        return self.typed(f"F{self.randrange(26)}")

    def course_code(self):
        return self.typed(f"C{self.randrange(13)}")

    def department(self, default_index=0):
        names = (
            "Foundation Studies",
            "Midwifery",
            "Languages & Letters",
            "Média/Design",
            "none",
        )
        return self.typed(self.mostly(names[default_index], *names))

    def term(self):
        default = self.choice(["Fall 2022", "Winter 2023", "Spring 2023", "Fall 2023"])
        return self.typed(
            self.mostly(default, "Summer 2022", "Full Year", "Fall  2023", "../" * 100)
        )

    def instant(self, days=40):
        return self.mostly(
            DST_GAP_TIMESTAMP + timedelta(days=self.randrange(days)),
            DST_GAP_TIMESTAMP,
            None,
        )

    def time_of_day(self, min_hour, max_hour):
        default = f"{self.randint(min_hour, max_hour):02d}:{self.choice(['00', '30'])}"
        return self.mostly(
            default, default, default, "00:00", "23:59", "12:00", "24:00", "9:00"
        )

    def assignment(self):
        days = "/".join(self.choices(["Mon", "Tue", "Sun"], k=self.randint(1, 3)))
        pattern = f"{days} {self.time_of_day(9, 12)}-{self.time_of_day(11, 14)}"
        edge_case_hours = (
            "n/a",
            "3,5",
            "-2",
            "0",
            "0.004",
            "2.505",
            "+.5",
            "168",
            "168.01",
            "1" * 9,
            "٣",
        )
        start = self.instant()
        duration_days = self.mostly(self.choice([1, 7, 14]), 0, -1, 0.001, 20_000)
        return (
            self.section_id(),
            self.mostly(self.faculty_id(), "TBA", "F1", "F1", "F77"),
            self.course_code(),
            self.term(),
            self.typed(
                self.mostly(pattern, pattern, "By arrangement", "Mon/ 09:00-10:00")
            ),
            self.typed(
                self.mostly(self.choice(["1", "2.5", "3", "4"]), *edge_case_hours)
            ),
            start,
            self.mostly(
                *[(start or DST_GAP_TIMESTAMP) + timedelta(days=duration_days)] * 3,
                None,
            ),
        )

    def person(self):
        first = self.choice(["Ana", "Anna", "Zoë"])
        last = self.choice(["O'Lee", "Olee", "Marsh"])
        cap = self.mostly(self.choice([6, 10, 20]), None, 0, -3, 2**31 - 1)
        email = self.typed(f"person{self.randrange(60)}@staff.example")
        details = (
            self.department(),
            self.typed("Tutor"),
            self.typed("Sessional"),
            "North",
        )
        return (
            self.faculty_id(),
            self.typed(first),
            last,
            self.typed(f"{first} {last}"),
            *details,
            cap,
            email,
        )

    def course(self):
        name = self.typed('Tides, "Lenses" and \\')
        numeric_fields = (self.mostly(3, None, 4), self.mostly(3, None, 6))
        return (
            self.course_code(),
            name,
            self.department(),
            *numeric_fields,
            self.term(),
            self.typed("Blended"),
        )

    def slot(self):
        day = self.typed(
            self.mostly(self.choice(["Mon", "Tue", "Sun"]), "Thurs", "Wed")
        )
        times = (self.time_of_day(8, 12), self.time_of_day(10, 15))
        return self.faculty_id(), day, *map(self.typed, times)

    def issue(self, issue_id):
        row_keys = {
            "Overload": self.faculty_id(),
            "Unassigned": self.choice([self.faculty_id(), "TBA", None, ""]),
            "DepartmentMismatch": self.section_id(),
            "DuplicateSection": self.section_id(),
            "BadHours": self.section_id(),
            "TimeOverlap": self.mostly(
                f"{self.section_id()}|{self.section_id()}", "|", "É7|Ｓ9", None
            ),
            "Handwritten": self.section_id(),
        }
        rule = self.choice(list(row_keys))
        labels = (rule, self.choice(["High", "Medium"]), ASSIGNMENTS.name)
        details = self.typed(
            self.choice(['a "quote", a \\', "two\nlines", "\\N", "cr\r\nlf\r"])
        )
        status = self.typed(self.choice(["Open", "Closed"]))
        return (
            issue_id,
            *map(self.typed, labels),
            row_keys[rule],
            details,
            self.instant(),
            status,
        )

    def closure(self, closure_id):
        issue_id = self.mostly(self.randrange(0, 900, 3), None, 6, 7)
        return closure_id, issue_id, self.instant(days=90), self.faculty_id(), None

    def change(self, change_id):
        changed_at = DST_GAP_TIMESTAMP + timedelta(hours=self.randrange(4))
        if self.random() < 0.25:
            return change_id, "delete", changed_at, self.section_id(), *[None] * 7
        return (
            change_id,
            self.mostly("upsert", "DELETE", ""),
            changed_at,
            *self.assignment(),
        )

    def deliveries(self):
        row_factories = zip(
            ENTITIES, (self.assignment, self.person, self.course, self.slot)
        )
        lines = [("rooms/1.csv", 1, "Room"), ("rooms/1.csv", 2, "A1")]
        for entity, make_row in row_factories:
            header = entity.header
            reversed_header = ",".join(reversed(entity.header.split(",")))
            lines.append((f"{entity.label}/only_header.csv", 1, header))
            for file_no, first_line in enumerate(
                [header, f"\N{BYTE ORDER MARK}{header.lower()}", reversed_header, None]
            ):
                file_lines = [
                    first_line,
                    *self.with_copies([self.csv_line(make_row()) for _ in range(25)]),
                ]
                file_name = f"{entity.label}/2023-01-0{file_no}.csv"
                lines += [
                    (file_name, line_no, text)
                    for line_no, text in enumerate(file_lines, 1)
                    if text is not None
                ]
        return lines

    def csv_line(self, row):
        def format_field(value):
            if isinstance(value, datetime):
                value = self.mostly(
                    f"{value:%Y-%m-%d %H:%M:%S}", "2023-02-30 09:00:00", "2023-02-03"
                )
            elif isinstance(value, int):
                value = self.mostly(value, 2**31, "1.5", "+7")
            text = "" if value is None else str(value)
            quoted = '"{}"'.format(text.replace('"', '""'))
            return quoted if set(text) & set('",') else self.mostly(text, quoted)

        line = ",".join(map(format_field, row))
        return self.mostly(
            line, "", " ", line[: len(line) // 2], f"{line},", f'"{line}', f'x"{line}'
        )
