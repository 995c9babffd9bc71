-- uses: curate_assignments, curate_courses
SELECT section.*, course_name, department, credits, delivery_mode
FROM curate_assignments AS section
LEFT JOIN curate_courses USING (course_code)
