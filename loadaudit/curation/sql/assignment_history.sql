SELECT
    change_id, section_key AS section_id, faculty_id, course_code, term, scheduled_hours_per_week,
    changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY section_key ORDER BY changed_at, change_id) AS valid_to
FROM (SELECT DISTINCT *, upper(trim(section_id, ' ')) AS section_key FROM assignment_changes)
WHERE section_key <> ''
QUALIFY op <> 'delete'
