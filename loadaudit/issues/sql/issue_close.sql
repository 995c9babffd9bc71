-- uses: open_exceptions
WITH requested AS (SELECT issue_id FROM open_exceptions SEMI JOIN issue_closures USING (issue_id))
SELECT * REPLACE (if(issue_id IN (FROM requested), 'Closed', status) AS status)
FROM issue_log
