-- uses: parsed_assignments
SELECT collated_person AS faculty_id, sum(hours)::DECIMAL(20, 2) AS hours, max_load_hours_per_week
FROM parsed_assignments
JOIN campus_faculty AS person ON collated_person = upper(rtrim(person.faculty_id, ' '))
GROUP BY collated_person, max_load_hours_per_week
HAVING sum(hours) > max_load_hours_per_week
