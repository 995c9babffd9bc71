-- uses: curate_faculty
SELECT *, if(trim(faculty_id, ' ') <> '', 'invalid', 'missing') AS reason
FROM campus_sections_assignments AS assignment
ANTI JOIN curate_faculty AS person ON upper(trim(assignment.faculty_id, ' ')) = person.faculty_id
