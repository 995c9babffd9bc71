-- uses: faculty_identity_clusters, faculty_profile
SELECT *
FROM (
    SELECT
        cluster_id, term,
        count(*) FILTER (sections > 0) AS ids,
        sum(hours)::DECIMAL(20, 2) AS hours,
        max(max_load_hours_per_week) AS max_load_hours_per_week
    FROM faculty_profile
    JOIN faculty_identity_clusters USING (faculty_id)
    GROUP BY cluster_id, term
    HAVING NOT bool_or(overloaded)
)
WHERE hours > max_load_hours_per_week
