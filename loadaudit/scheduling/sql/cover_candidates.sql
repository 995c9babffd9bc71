-- uses: screened_assignments, curate_assignments, curate_faculty
WITH needs AS (
    SELECT course_key AS course_code, term_key AS term, count(*) AS unassigned_rows
    FROM screened_assignments
    WHERE unassigned AND course_key <> '' AND term_key IS NOT NULL
    GROUP BY ALL
),
candidates AS (
    SELECT *, (max_load_hours_per_week - coalesce(hours, 0))::DECIMAL(20, 2) AS spare_hours
    FROM needs
    JOIN (SELECT DISTINCT course_code, faculty_id FROM curate_assignments) USING (course_code)
    JOIN curate_faculty USING (faculty_id)
    LEFT JOIN (
        SELECT faculty_id, term, sum(hours) AS hours FROM curate_assignments GROUP BY ALL
    ) USING (faculty_id, term)
)
SELECT
    course_code, term,
    (row_number() OVER (PARTITION BY course_code, term ORDER BY spare_hours DESC, faculty_id))::INT
        AS position,
    faculty_id, spare_hours, unassigned_rows
FROM candidates
WHERE spare_hours > 0
QUALIFY position <= 3
