-- uses: weekly_meetings, curate_availability
SELECT
    section_id, day, faculty_id, meeting_minutes,
    (meeting_minutes - sum(shared_minutes))::INT AS uncovered_minutes
FROM (
    SELECT
        section_id, day, faculty_id,
        meeting.end_minute - meeting.start_minute AS meeting_minutes,
        CASE
            WHEN slot.start_minute < meeting.end_minute AND meeting.start_minute < slot.end_minute
            THEN least(meeting.end_minute, slot.end_minute)
                - greatest(meeting.start_minute, slot.start_minute)
            ELSE 0
        END AS shared_minutes
    FROM weekly_meetings AS meeting
    LEFT JOIN curate_availability AS slot USING (faculty_id, day)
)
GROUP BY section_id, day, faculty_id, meeting_minutes
HAVING uncovered_minutes > 0
