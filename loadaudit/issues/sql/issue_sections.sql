-- The section ids that each issue's row key names, once each; blank ids are the empty text.
SELECT issue_id, coalesce(upper(trim(row_key, ' ')), '') AS section_key
FROM issue_log
WHERE rule_name IN ('DepartmentMismatch', 'DuplicateSection', 'BadHours')
UNION
SELECT issue_id, upper(trim(piece, ' '))
FROM (SELECT *, unnest(string_split(row_key, '|')) AS piece FROM issue_log)
WHERE rule_name = 'TimeOverlap' AND trim(piece, ' ') <> ''
