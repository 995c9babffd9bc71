-- uses: findings_to_log, rule_order
WITH added AS (
    SELECT
        rule_name,
        count(*) AS issues,
        (SELECT coalesce(max(issue_id), 0) FROM issue_log)
            + (sum(count(*)) OVER (ORDER BY turn))::BIGINT AS last_new_id
    FROM findings_to_log
    JOIN rule_order USING (rule_name)
    GROUP BY rule_name, turn
),
earlier AS (SELECT rule_name, count(*) AS issues FROM issue_log GROUP BY rule_name)
SELECT
    rule_name,
    coalesce(earlier.issues, 0) AS issues_before,
    coalesce(added.issues, 0) AS issues_added,
    last_new_id - added.issues + 1 AS first_new_id,
    last_new_id
FROM earlier
FULL JOIN added USING (rule_name)
