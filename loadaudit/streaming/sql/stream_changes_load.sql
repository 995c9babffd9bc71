-- uses: merge_assignment_changes
SELECT
    upper(trim(faculty_id, ' ')) AS faculty_id,
    nullif(upper(trim(term, ' ')), '') AS term,
    count(*) AS row_count,
    coalesce(
        sum(try_cast(scheduled_hours_per_week AS DECIMAL(10, 2)))
            FILTER (regexp_full_match(scheduled_hours_per_week, ' *[+-]?[0-9.]*[0-9][.]? *')),
        0
    )::DECIMAL(20, 2) AS hours
FROM merge_assignment_changes
WHERE trim(faculty_id, ' ') <> ''
GROUP BY ALL
