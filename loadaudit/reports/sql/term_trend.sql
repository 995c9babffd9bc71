-- uses: sections_with_courses
SELECT
    *,
    lag(term) OVER in_time AS previous_term,
    (hours - lag(hours) OVER in_time)::DECIMAL(20, 2) AS hours_change,
    (100 * hours_change)::DOUBLE / (lag(hours) OVER in_time)::DOUBLE AS change_pct
FROM (
    SELECT department, term, sum(hours)::DECIMAL(20, 2) AS hours
    FROM sections_with_courses
    WHERE regexp_full_match(term, '(WINTER|SPRING|SUMMER|FALL) [0-9]{4}')
    GROUP BY ALL
)
WINDOW in_time AS (
    PARTITION BY department
    ORDER BY term[-4:], list_position(['WINTER', 'SPRING', 'SUMMER', 'FALL'], term[:-6])
)
