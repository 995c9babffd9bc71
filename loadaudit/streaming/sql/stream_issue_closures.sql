SELECT DISTINCT closure_id, issue_id, rule_name, detected_on, closed_on
FROM issue_closures
JOIN issue_log USING (issue_id)
WHERE closed_on BETWEEN detected_on AND detected_on + INTERVAL 30 DAY
