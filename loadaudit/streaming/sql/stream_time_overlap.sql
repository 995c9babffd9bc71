-- uses: overlapping_pairs
SELECT DISTINCT upper(rtrim(COLUMNS(['faculty_id', 'a_section', 'b_section']), ' '))
FROM overlapping_pairs
