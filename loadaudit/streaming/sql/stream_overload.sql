-- uses: overload_by_term
SELECT * EXCLUDE (hours_over) FROM overload_by_term
