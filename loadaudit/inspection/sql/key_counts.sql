-- Every key of the four inputs, with its rows and its distinct versions.
WITH keyed(table_name, raw_key, raw_day, version) AS (
    SELECT 'campus_sections_assignments', section_id, NULL, [*COLUMNS(* EXCLUDE section_id)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM campus_sections_assignments)
    UNION ALL
    SELECT 'campus_faculty', faculty_id, NULL, [*COLUMNS(* EXCLUDE faculty_id)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM campus_faculty)
    UNION ALL
    SELECT 'campus_courses', course_code, NULL, [*COLUMNS(* EXCLUDE course_code)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM campus_courses)
    UNION ALL
    SELECT 'campus_faculty_availability', faculty_id, day, [available_start, available_end]
    FROM campus_faculty_availability
)
SELECT
    table_name, upper(rtrim(raw_key, ' ')) AS key_value, upper(rtrim(raw_day, ' ')) AS day,
    count(*) AS row_count, count(DISTINCT version) AS versions
FROM keyed
GROUP BY ALL
