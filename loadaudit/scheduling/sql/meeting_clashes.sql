-- uses: weekly_meetings
WITH held AS (
    FROM (
        SELECT *, unnest(generate_series(start_date::DATE, end_date::DATE, INTERVAL 1 DAY)) AS date
        FROM weekly_meetings
        WHERE start_date < end_date
    )
    WHERE upper(strftime(date, '%a')) = day
)
SELECT
    faculty_id, a.section_id AS a_section, b.section_id AS b_section,
    count(*) AS clash_days, min(date)::DATE AS first_clash
FROM held AS a
JOIN held AS b USING (faculty_id, date)
WHERE a.section_id < b.section_id
    AND a.start_minute < b.end_minute AND b.start_minute < a.end_minute
GROUP BY ALL
