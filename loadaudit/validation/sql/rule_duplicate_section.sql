-- uses: repeated_sections
SELECT
    'DuplicateSection' AS rule_name, 'Medium' AS severity,
    'campus_sections_assignments' AS table_name,
    section_id AS row_key,
    format('SectionID appears {} times', row_count) AS details
FROM repeated_sections
