-- uses: curate_assignments
SELECT * FROM curate_assignments WHERE start_date < end_date
