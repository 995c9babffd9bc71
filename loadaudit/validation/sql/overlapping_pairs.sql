-- uses: section_pairs
SELECT *, greatest(a_start, b_start) AS overlap_start, least(a_end, b_end) AS overlap_end
FROM section_pairs
WHERE overlap_start < overlap_end
