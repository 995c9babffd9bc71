-- uses: valid_intervals
SELECT * FROM valid_intervals ORDER BY start_date, end_date, section_id, faculty_id LIMIT 20
