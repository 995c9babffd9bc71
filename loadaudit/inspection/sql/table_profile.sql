WITH cells AS (
    SELECT 'campus_sections_assignments' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM campus_sections_assignments)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'campus_faculty', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM campus_faculty)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'campus_courses', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM campus_courses)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'campus_faculty_availability', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM campus_faculty_availability)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
)
SELECT
    described.table_name,
    described.column_name,
    CASE described.data_type
        WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'timestamp_ntz'
    END AS data_type,
    count(cells.column_name) AS row_count,
    count(cells.column_name) - count(value) AS null_count,
    count(*) FILTER (trim(value, ' ') = '') AS blank_count,
    count(DISTINCT value) AS distinct_count
FROM information_schema.columns AS described
LEFT JOIN cells
    ON cells.table_name = described.table_name AND cells.column_name = described.column_name
WHERE starts_with(described.table_name, 'campus_')
GROUP BY ALL
