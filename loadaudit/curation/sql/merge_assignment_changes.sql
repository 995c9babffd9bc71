WITH latest AS (
    SELECT *, upper(trim(section_id, ' ')) AS section_key
    FROM assignment_changes
    WHERE section_key <> ''
    QUALIFY 1 = row_number() OVER (PARTITION BY section_key ORDER BY changed_at DESC, change_id DESC)
)
SELECT *, NULL::BIGINT AS change_id
FROM campus_sections_assignments AS assignment
ANTI JOIN latest ON upper(trim(assignment.section_id, ' ')) = section_key
UNION ALL BY NAME
SELECT * EXCLUDE (op, changed_at, section_key) FROM latest WHERE op <> 'delete'
