-- uses: standard_findings, rule_order
SELECT rule_name, severity, issues, last_id - issues + 1 AS first_id, last_id
FROM (
    SELECT
        rule_name, severity,
        count(*) AS issues,
        (SELECT coalesce(max(issue_id), 0) FROM issue_log)
            + (sum(count(*)) OVER (ORDER BY turn))::BIGINT AS last_id
    FROM standard_findings
    JOIN rule_order USING (rule_name)
    GROUP BY rule_name, severity, turn
)
