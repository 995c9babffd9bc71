-- uses: sections_with_courses
SELECT
    term, department, count(*) AS sections, sum(hours)::DECIMAL(20, 2) AS hours,
    count(DISTINCT faculty_id) AS faculty, count(DISTINCT course_code) AS courses
FROM sections_with_courses
WHERE term IN ('SPRING 2023', 'FALL 2023')
    AND department IN ('FOUNDATION STUDIES', 'LANGUAGES & LETTERS', 'MIDWIFERY')
GROUP BY ALL
