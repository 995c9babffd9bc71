-- uses: checked_lines
SELECT
    file_name, line_no,
    fields[1] AS section_id, fields[2] AS faculty_id, fields[3] AS course_code, fields[4] AS term,
    fields[5] AS meeting_pattern, fields[6] AS scheduled_hours_per_week,
    fields[7]::TIMESTAMP AS start_date, fields[8]::TIMESTAMP AS end_date
FROM checked_lines
WHERE entity = 'assignments' AND loads
