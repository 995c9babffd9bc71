-- uses: row_outcomes
SELECT
    term_key AS term, outcome,
    count(*) AS row_count, coalesce(sum(hours), 0)::DECIMAL(20, 2) AS hours
FROM row_outcomes
GROUP BY term_key, outcome
