-- uses: enrich_assignments
SELECT *
FROM (
    SELECT * REPLACE (
        nullif(upper(trim(faculty_department, ' ')), '') AS faculty_department,
        nullif(upper(trim(course_department, ' ')), '') AS course_department
    )
    FROM enrich_assignments
)
WHERE faculty_department <> course_department
