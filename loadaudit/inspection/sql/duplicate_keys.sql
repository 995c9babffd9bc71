-- uses: key_counts
SELECT * FROM key_counts WHERE row_count > 1
