-- uses: curate_faculty
WITH RECURSIVE traits AS (
    SELECT faculty_id, [upper(trim(email, ' '))] AS trait
    FROM curate_faculty
    WHERE trim(email, ' ') <> ''
    UNION ALL
    SELECT faculty_id, [upper(trim(full_name, ' ')), department]
    FROM curate_faculty
    WHERE trim(full_name, ' ') <> '' AND department IS NOT NULL
),
reach(faculty_id, reached) AS (
    SELECT faculty_id, faculty_id FROM curate_faculty
    UNION
    SELECT reach.faculty_id, other.faculty_id
    FROM reach
    JOIN traits AS own ON own.faculty_id = reached
    JOIN traits AS other ON other.trait = own.trait
)
SELECT faculty_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY faculty_id
