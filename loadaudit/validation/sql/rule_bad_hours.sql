-- uses: parsed_assignments
SELECT
    'BadHours' AS rule_name, 'Medium' AS severity, 'campus_sections_assignments' AS table_name,
    section_id AS row_key,
    CASE
        WHEN coalesce(trim(scheduled_hours_per_week, ' '), '') = '' THEN 'Missing hours'
        WHEN hours IS NULL THEN 'Non-numeric hours: ' || scheduled_hours_per_week
        ELSE 'Hours out of range: ' || scheduled_hours_per_week
    END AS details
FROM parsed_assignments
WHERE hours IS NULL OR hours <= 0 OR hours > 168
