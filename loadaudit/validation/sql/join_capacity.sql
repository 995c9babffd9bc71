SELECT assignment.*, person.max_load_hours_per_week
FROM campus_sections_assignments AS assignment
JOIN campus_faculty AS person
    ON upper(rtrim(assignment.faculty_id, ' ')) = upper(rtrim(person.faculty_id, ' '))
