"""Explicit schemas for the input tables. No schema is inferred, and every column is nullable."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = IntegerType()
LONG = LongType()
TIMESTAMP = TimestampNTZType()

# Column of the people table that holds a faculty member's maximum weekly teaching hours.
CAP = "max_load_hours_per_week"


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class Table:
    """The storage name and schema of an input table."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


@dataclass(frozen=True)
class Entity(Table):
    """A table that is also delivered as CSV files, in a folder named ``label``."""

    label: str
    key: tuple[str, ...]
    header: str


ASSIGNMENTS = Entity(
    name="campus_sections_assignments",
    label="assignments",
    key=("section_id",),
    header=(
        "SectionID,FacultyID,CourseCode,Term,MeetingPattern,ScheduledHoursPerWeek,StartDate,EndDate"
    ),
    schema=columns(
        section_id=TEXT,
        faculty_id=TEXT,
        course_code=TEXT,
        term=TEXT,
        meeting_pattern=TEXT,
        scheduled_hours_per_week=TEXT,
        start_date=TIMESTAMP,
        end_date=TIMESTAMP,
    ),
)

FACULTY = Entity(
    name="campus_faculty",
    label="faculty",
    key=("faculty_id",),
    header=(
        "FacultyID,FirstName,LastName,FullName,Department,Rank,EmployeeType,Campus,"
        "MaxLoadHoursPerWeek,Email"
    ),
    schema=columns(
        faculty_id=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        full_name=TEXT,
        department=TEXT,
        rank=TEXT,
        employee_type=TEXT,
        campus=TEXT,
        max_load_hours_per_week=INTEGER,
        email=TEXT,
    ),
)

COURSES = Entity(
    name="campus_courses",
    label="courses",
    key=("course_code",),
    header="CourseCode,CourseName,Department,Credits,ContactHoursPerWeek,Term,DeliveryMode",
    schema=columns(
        course_code=TEXT,
        course_name=TEXT,
        department=TEXT,
        credits=INTEGER,
        contact_hours_per_week=INTEGER,
        term=TEXT,
        delivery_mode=TEXT,
    ),
)

AVAILABILITY = Entity(
    name="campus_faculty_availability",
    label="availability",
    key=("faculty_id", "day"),
    header="FacultyID,Day,AvailableStart,AvailableEnd",
    schema=columns(faculty_id=TEXT, day=TEXT, available_start=TEXT, available_end=TEXT),
)

ENTITIES = (ASSIGNMENTS, FACULTY, COURSES, AVAILABILITY)

ALLOWLIST = Table(
    "department_allowlist", columns(faculty_department=TEXT, course_department=TEXT)
)

ISSUE_LOG = Table(
    "issue_log",
    columns(
        issue_id=LONG,
        rule_name=TEXT,
        severity=TEXT,
        table_name=TEXT,
        row_key=TEXT,
        details=TEXT,
        detected_on=TIMESTAMP,
        status=TEXT,
    ),
)

CLOSURES = Table(
    "issue_closures",
    columns(
        closure_id=LONG, issue_id=LONG, closed_on=TIMESTAMP, closed_by=TEXT, note=TEXT
    ),
)

CHANGES = Table(
    "assignment_changes",
    StructType(
        [*columns(change_id=LONG, op=TEXT, changed_at=TIMESTAMP), *ASSIGNMENTS.schema]
    ),
)

INTAKE_LINES = Table("intake_lines", columns(file_name=TEXT, line_no=LONG, line=TEXT))

IMPORT_FIELDS = Table(
    "erp_import_fields",
    columns(
        field_id=LONG,
        file_name=TEXT,
        field_name=TEXT,
        source_column=TEXT,
        required=BooleanType(),
        max_length=INTEGER,
        refers_to=TEXT,
    ),
)

TABLES = (
    *ENTITIES,
    ALLOWLIST,
    ISSUE_LOG,
    CLOSURES,
    CHANGES,
    INTAKE_LINES,
    IMPORT_FIELDS,
)
