-- uses: curate_faculty
SELECT DISTINCT
    faculty_id, day,
    try_cast(available_start[1:2] AS INT) * 60 + try_cast(available_start[4:5] AS INT) AS start_minute,
    try_cast(available_end[1:2] AS INT) * 60 + try_cast(available_end[4:5] AS INT) AS end_minute
FROM (SELECT upper(trim(COLUMNS(*), ' ')) FROM campus_faculty_availability)
WHERE faculty_id IN (SELECT faculty_id FROM curate_faculty)
    AND day IN ('MON', 'TUE', 'WED', 'THU', 'FRI', 'SAT', 'SUN')
    AND regexp_full_match(available_start, '([01][0-9]|2[0-3]):[0-5][0-9]')
    AND regexp_full_match(available_end, '([01][0-9]|2[0-3]):[0-5][0-9]')
    AND start_minute < end_minute
