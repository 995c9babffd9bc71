-- One row per curated section with a usable pattern and each weekday on which it meets.
-- uses: curate_assignments
SELECT DISTINCT
    section_id, faculty_id, start_date, end_date,
    unnest(string_split(pattern[:-13], '/')) AS day,
    try_cast(pattern[-11:-10] AS INT) * 60 + try_cast(pattern[-8:-7] AS INT) AS start_minute,
    try_cast(pattern[-5:-4] AS INT) * 60 + try_cast(pattern[-2:] AS INT) AS end_minute
FROM (SELECT *, upper(trim(meeting_pattern, ' ')) AS pattern FROM curate_assignments)
WHERE start_minute < end_minute AND regexp_full_match(
    pattern,
    '((MON|TUE|WED|THU|FRI|SAT|SUN)/)*(MON|TUE|WED|THU|FRI|SAT|SUN) '
        || '([01][0-9]|2[0-3]):[0-5][0-9]-([01][0-9]|2[0-3]):[0-5][0-9]'
)
