-- uses: checked_lines
SELECT
    file_name, entity, header_ok,
    count(*) FILTER (loads) AS loaded, count(*) FILTER (is_data AND NOT loads) AS rejected
FROM checked_lines
GROUP BY ALL
