-- uses: curate_faculty, curate_availability
SELECT
    faculty_id,
    count(DISTINCT day)::INT AS days_available,
    coalesce(sum(end_minute - start_minute), 0) / 60 AS hours_available,
    coalesce(
        list(
            printf(
                '%s %02d:%02d-%02d:%02d',
                day, start_minute // 60, start_minute % 60, end_minute // 60, end_minute % 60
            )
            ORDER BY strpos('MON TUE WED THU FRI SAT SUN', day), start_minute
        ) FILTER (day IS NOT NULL),
        []
    ) AS slots
FROM curate_faculty
LEFT JOIN curate_availability USING (faculty_id)
GROUP BY faculty_id
