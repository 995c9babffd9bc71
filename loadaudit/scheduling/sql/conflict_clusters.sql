-- uses: dated_sections
WITH RECURSIVE links AS (
    SELECT a.section_id, b.section_id AS reached
    FROM dated_sections AS a
    JOIN dated_sections AS b USING (faculty_id)
    WHERE a.start_date < b.end_date AND b.start_date < a.end_date
),
reach AS (
    FROM links
    UNION
    SELECT reach.section_id, links.reached FROM reach JOIN links ON links.section_id = reach.reached
)
SELECT
    reach.section_id, faculty_id, min(reached) AS cluster_id, count(*) AS cluster_size,
    min(start_date) AS cluster_start, max(end_date) AS cluster_end
FROM reach
JOIN dated_sections AS member ON member.section_id = reached
GROUP BY ALL
HAVING cluster_size > 1
