-- uses: sections_with_courses
SELECT course_code, dimension, value, count(*) AS sections, sum(hours)::DECIMAL(20, 2) AS hours
FROM sections_with_courses
UNPIVOT INCLUDE NULLS (
    value FOR dimension IN (section_id AS section, delivery_mode, term, faculty_id AS instructor)
)
GROUP BY ALL
