SELECT
    date_trunc('week', detected_on)::DATE AS week_start, rule_name, severity,
    count(*) AS issues, count(*) FILTER (upper(rtrim(status, ' ')) = 'OPEN') AS open_issues
FROM issue_log
WHERE detected_on IS NOT NULL
GROUP BY ALL
