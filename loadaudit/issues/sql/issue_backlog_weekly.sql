WITH lives AS (
    SELECT
        rule_name,
        date_trunc('week', detected_on) AS opened_in,
        date_trunc('week', min(closed_on)) AS closed_in,
        (epoch_us(min(closed_on)) - epoch_us(detected_on)) / 86400e6 AS days
    FROM issue_log AS issue
    LEFT JOIN issue_closures AS request
        ON request.issue_id = issue.issue_id AND closed_on >= detected_on
    WHERE detected_on IS NOT NULL
    GROUP BY issue.issue_id, rule_name, detected_on
),
weeks AS (
    SELECT unnest(generate_series(min(opened_in), max(coalesce(closed_in, opened_in)), INTERVAL 7 DAY))
        AS week
    FROM lives
)
SELECT
    rule_name,
    week::DATE AS week_start,
    count(*) FILTER (opened_in = week) AS opened,
    count(*) FILTER (closed_in = week) AS closed,
    count(*) FILTER (opened_in <= week) - count(*) FILTER (closed_in <= week) AS backlog,
    avg(days) FILTER (closed_in = week) AS mean_days_to_close
FROM lives, weeks
GROUP BY rule_name, week
