-- uses: parsed_assignments, curate_faculty
SELECT *, (hours - max_load_hours_per_week)::DECIMAL(20, 2) AS hours_over
FROM (
    SELECT
        person.faculty_id, term_key AS term, sum(hours)::DECIMAL(20, 2) AS hours,
        max_load_hours_per_week
    FROM parsed_assignments
    JOIN curate_faculty AS person ON person.faculty_id = person_key
    GROUP BY ALL
)
WHERE hours_over > 0
