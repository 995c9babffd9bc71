-- uses: dated_sections, curate_faculty
SELECT
    faculty_id, peak_hours, peak_start, max_load_hours_per_week,
    coalesce(peak_hours > max_load_hours_per_week, false) AS overloaded
FROM (
    SELECT faculty_id, peak_start, sum(hours)::DECIMAL(20, 2) AS peak_hours
    FROM (SELECT DISTINCT faculty_id, start_date AS peak_start FROM dated_sections)
    JOIN dated_sections USING (faculty_id)
    WHERE start_date <= peak_start AND peak_start < end_date
    GROUP BY ALL
)
JOIN curate_faculty USING (faculty_id)
QUALIFY 1 = row_number() OVER (PARTITION BY faculty_id ORDER BY peak_hours DESC, peak_start)
