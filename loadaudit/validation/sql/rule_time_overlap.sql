-- uses: overlapping_pairs
SELECT
    'TimeOverlap' AS rule_name, 'High' AS severity, 'campus_sections_assignments' AS table_name,
    a_section || '|' || b_section AS row_key,
    format(
        'FacultyID={}; A={} [{} - {}]; B={} [{} - {}]',
        faculty_id,
        a_section, strftime(a_start, '%Y-%m-%d %H:%M'), strftime(a_end, '%Y-%m-%d %H:%M'),
        b_section, strftime(b_start, '%Y-%m-%d %H:%M'), strftime(b_end, '%Y-%m-%d %H:%M')
    ) AS details
FROM overlapping_pairs
