SELECT
    'BadDates' AS rule_name, 'Medium' AS severity, 'campus_sections_assignments' AS table_name,
    section_id AS row_key,
    CASE
        WHEN period IS NULL THEN 'Missing start or end date'
        WHEN end_date <= start_date THEN 'End is not after start: ' || period
        ELSE 'Runs for more than a year: ' || period
    END AS details
FROM (
    SELECT
        *,
        strftime(start_date, '%Y-%m-%d %H:%M') || strftime(end_date, ' - %Y-%m-%d %H:%M') AS period
    FROM campus_sections_assignments
)
WHERE (start_date < end_date AND end_date <= start_date + INTERVAL 1 YEAR) IS NOT TRUE
