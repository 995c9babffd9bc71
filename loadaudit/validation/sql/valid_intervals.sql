SELECT section_id, faculty_id, start_date, end_date
FROM campus_sections_assignments
WHERE trim(faculty_id, ' ') <> '' AND start_date < end_date
