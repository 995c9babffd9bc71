-- uses: parsed_assignments
SELECT collated_section AS section_id, count(*) AS row_count
FROM parsed_assignments
GROUP BY collated_section
HAVING row_count > 1
