-- uses: checked_lines, curate_faculty
WITH delivered AS (
    SELECT
        upper(trim(fields[1], ' ')) AS faculty_id,
        fields[2] AS first_name, fields[3] AS last_name, fields[4] AS full_name,
        nullif(upper(trim(fields[5], ' ')), '') AS department,
        fields[6] AS rank, fields[7] AS employee_type, fields[8] AS campus,
        try_cast(fields[9] AS INT) AS max_load_hours_per_week, fields[10] AS email
    FROM checked_lines
    WHERE entity = 'faculty' AND loads AND faculty_id <> ''
    QUALIFY 1 = row_number() OVER (PARTITION BY faculty_id ORDER BY file_name DESC, line_no DESC)
),
changed AS (FROM delivered EXCEPT FROM curate_faculty)
SELECT *, if(faculty_id IN (SELECT faculty_id FROM curate_faculty), 'updated', 'inserted') AS action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM curate_faculty ANTI JOIN changed USING (faculty_id)
