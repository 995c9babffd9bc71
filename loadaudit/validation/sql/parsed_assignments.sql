-- The assignments with their ids as they are compared, and their hours as a number.
SELECT
    *,
    upper(trim(section_id, ' ')) AS section_key,
    upper(trim(faculty_id, ' ')) AS person_key,
    upper(trim(course_code, ' ')) AS course_key,
    nullif(upper(trim(term, ' ')), '') AS term_key,
    upper(rtrim(section_id, ' ')) AS collated_section,
    upper(rtrim(faculty_id, ' ')) AS collated_person,
    CASE
        WHEN regexp_full_match(scheduled_hours_per_week, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *')
        THEN try_cast(scheduled_hours_per_week AS DECIMAL(10, 2))
    END AS hours
FROM campus_sections_assignments
