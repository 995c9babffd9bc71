SELECT
    * EXCLUDE (detected_on),
    count(*) OVER problem AS entries,
    min(detected_on) OVER problem AS first_seen,
    max(detected_on) OVER problem AS last_seen
FROM issue_log
WINDOW problem AS (
    PARTITION BY upper(rtrim(rule_name, ' ')), upper(rtrim(table_name, ' ')),
        upper(rtrim(row_key, ' '))
)
QUALIFY issue_id = max(issue_id) OVER problem
