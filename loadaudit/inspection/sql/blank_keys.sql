SELECT * FROM campus_sections_assignments WHERE trim(faculty_id, ' ') = ''
