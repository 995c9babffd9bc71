-- uses: key_counts
SELECT
    table_name,
    coalesce(sum(counts.row_count), 0)::BIGINT AS row_count,
    count(counts.row_count) AS distinct_keys,
    count(*) FILTER (counts.row_count > 1) AS duplicated_keys,
    coalesce(sum(counts.row_count - 1), 0)::BIGINT AS surplus_rows
FROM (
    VALUES ('campus_sections_assignments'), ('campus_faculty'), ('campus_courses'),
        ('campus_faculty_availability')
) AS inputs(table_name)
LEFT JOIN key_counts AS counts USING (table_name)
GROUP BY table_name
