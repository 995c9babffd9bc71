-- Every line of a delivered file with its unquoted fields, and whether it loads.
WITH entities(entity, header, integer_fields, timestamp_fields) AS (
    VALUES
        ('assignments', 'SectionID,FacultyID,CourseCode,Term,MeetingPattern,'
            || 'ScheduledHoursPerWeek,StartDate,EndDate', [], [7, 8]),
        ('faculty', 'FacultyID,FirstName,LastName,FullName,Department,Rank,EmployeeType,Campus,'
            || 'MaxLoadHoursPerWeek,Email', [9], []),
        ('courses', 'CourseCode,CourseName,Department,Credits,ContactHoursPerWeek,Term,'
            || 'DeliveryMode', [4, 5], []),
        ('availability', 'FacultyID,Day,AvailableStart,AvailableEnd', [], [])
),
cut AS (
    SELECT
        *,
        bool_or(line_no = 1 AND lower(line) IN (lower(header), chr(65279) || lower(header)))
            OVER (PARTITION BY file_name) AS header_ok,
        regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1) AS pieces
    FROM intake_lines
    JOIN entities ON starts_with(file_name, entity || '/')
),
unquoted AS (
    SELECT
        *,
        [nullif(if(p[1] = '"', replace(p[2:-2], '""', '"'), p), '') FOR p IN pieces] AS fields
    FROM cut
)
SELECT
    file_name, line_no, entity, header_ok, fields,
    line_no > 1 AND line <> '' AS is_data,
    is_data AND header_ok
        AND array_to_string(pieces, ',') = line
        AND len(pieces) = len(string_split(header, ','))
        AND 0 = len([
            f FOR f IN list_select(fields, integer_fields) IF NOT (
                regexp_full_match(f, '[+-]?[0-9]+') AND (f IS NULL OR try_cast(f AS INT) IS NOT NULL)
            )
        ])
        AND 0 = len([
            f FOR f IN list_select(fields, timestamp_fields)
            IF strftime(try_cast(f AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM f
        ]) AS loads
FROM unquoted
