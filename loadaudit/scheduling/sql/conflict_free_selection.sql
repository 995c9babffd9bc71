-- uses: dated_sections
WITH RECURSIVE in_turn AS (
    SELECT *, row_number() OVER (PARTITION BY faculty_id ORDER BY end_date, section_id) AS turn
    FROM dated_sections
),
walk AS (
    SELECT section_id, faculty_id, true AS kept, turn, end_date AS busy_until
    FROM in_turn
    WHERE turn = 1
    UNION ALL
    SELECT
        next.section_id, next.faculty_id, start_date >= busy_until, next.turn,
        if(start_date >= busy_until, end_date, busy_until)
    FROM walk
    JOIN in_turn AS next ON next.faculty_id = walk.faculty_id AND next.turn = walk.turn + 1
)
SELECT section_id, faculty_id, kept FROM walk
