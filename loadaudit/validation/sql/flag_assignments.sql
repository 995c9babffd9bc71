-- uses: flagged_assignments
SELECT
    section_id, faculty_id, course_code, term, meeting_pattern, scheduled_hours_per_week,
    start_date, end_date,
    flatten([
        if(bad_hours, ['BadHours'], []),
        if(department_mismatch, ['DepartmentMismatch'], []),
        if(duplicate_section, ['DuplicateSection'], []),
        if(overload, ['Overload'], []),
        if(time_overlap, ['TimeOverlap'], []),
        if(unassigned, ['Unassigned'], [])
    ]) AS rules
FROM flagged_assignments
