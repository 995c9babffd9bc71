-- uses: csv_intake, csv_ingest_assignments, curate_faculty
WITH findings AS (
    SELECT file_name, 'unassigned' AS rule
    FROM csv_ingest_assignments AS loaded
    ANTI JOIN curate_faculty AS person ON person.faculty_id = upper(trim(loaded.faculty_id, ' '))
    UNION ALL
    SELECT file_name, 'department_mismatch'
    FROM csv_ingest_assignments AS loaded
    JOIN campus_faculty AS person
        ON upper(trim(person.faculty_id, ' ')) = upper(trim(loaded.faculty_id, ' '))
    JOIN campus_courses AS course
        ON upper(trim(course.course_code, ' ')) = upper(trim(loaded.course_code, ' '))
    WHERE nullif(upper(trim(person.department, ' ')), '')
        <> nullif(upper(trim(course.department, ' ')), '')
    UNION ALL
    SELECT file_name, 'bad_hours'
    FROM csv_ingest_assignments
    WHERE (
        regexp_full_match(scheduled_hours_per_week, ' *[+-]?[0-9.]*[0-9][.]? *')
        AND try_cast(scheduled_hours_per_week AS DECIMAL(10, 2)) BETWEEN 0.01 AND 168
    ) IS NOT TRUE
)
SELECT
    file_name, loaded, rejected,
    count(*) FILTER (rule = 'unassigned') AS unassigned,
    count(*) FILTER (rule = 'department_mismatch') AS department_mismatch,
    count(*) FILTER (rule = 'bad_hours') AS bad_hours
FROM csv_intake
LEFT JOIN findings USING (file_name)
WHERE entity = 'assignments'
GROUP BY ALL
