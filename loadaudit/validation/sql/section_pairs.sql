-- uses: valid_intervals
SELECT
    a.faculty_id,
    a.section_id AS a_section, a.start_date AS a_start, a.end_date AS a_end,
    b.section_id AS b_section, b.start_date AS b_start, b.end_date AS b_end
FROM valid_intervals AS a
JOIN valid_intervals AS b
    ON upper(rtrim(a.faculty_id, ' ')) = upper(rtrim(b.faculty_id, ' '))
    AND upper(rtrim(a.section_id, ' ')) < upper(rtrim(b.section_id, ' '))
