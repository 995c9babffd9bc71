-- uses: screened_assignments
SELECT
    *,
    CASE
        WHEN coalesce(section_key, '') = '' THEN 'MissingSectionID'
        WHEN duplicate_section THEN 'DuplicateSection'
        WHEN unassigned THEN 'Unassigned'
        WHEN department_mismatch THEN 'DepartmentMismatch'
        WHEN bad_hours THEN 'BadHours'
        ELSE 'Kept'
    END AS outcome
FROM screened_assignments
