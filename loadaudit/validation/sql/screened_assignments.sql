-- Each assignment with the rules that can exclude it from the curated table.
-- uses: parsed_assignments, curate_faculty, mismatch_detail
SELECT
    *,
    NOT EXISTS (FROM curate_faculty AS person WHERE person.faculty_id = person_key) AS unassigned,
    EXISTS (
        FROM mismatch_detail AS found
        WHERE found.faculty_id = assignment.faculty_id
            AND found.course_code = assignment.course_code
    ) AS department_mismatch,
    hours IS NULL OR hours <= 0 OR hours > 168 AS bad_hours,
    1 < row_number() OVER (
        PARTITION BY nullif(section_key, '')
        ORDER BY faculty_id, course_code, term, meeting_pattern, scheduled_hours_per_week,
            start_date, end_date, section_id
    ) AS duplicate_section
FROM parsed_assignments AS assignment
