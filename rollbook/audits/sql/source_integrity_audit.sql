WITH checks AS (
    SELECT 'course_unnamed' AS rule_name, count(*) AS checked, count_if(coalesce(name, '') = '') AS failed FROM course
    UNION ALL
    SELECT 'course_shared_name', count(*), count_if(EXISTS (FROM course o WHERE o.name = c.name AND o.id <> c.id))
    FROM course c
    UNION ALL
    SELECT 'schedule_no_course', count(*), count_if(NOT EXISTS (FROM course c WHERE c.id = s.course_id))
    FROM course_schedule s
    UNION ALL
    SELECT 'schedule_bad_dates', count(*), count_if(coalesce(start_dt > end_dt, true)) FROM course_schedule
    UNION ALL
    SELECT 'schedule_bad_days', count(*), count_if(NOT regexp_full_match(coalesce(course_days, ''), '[1-7](,[1-7])*'))
    FROM course_schedule
    UNION ALL
    SELECT 'schedule_many_semesters', count(*),
        count_if((SELECT count(DISTINCT semester) FROM enrollment e WHERE e.schedule_id = s.id) > 1)
    FROM course_schedule s
    UNION ALL
    SELECT 'enrollment_incomplete', count(*), count_if(
        student_id IS NULL OR schedule_id IS NULL OR academic_year IS NULL OR semester IS NULL OR enroll_dt IS NULL)
    FROM enrollment
    UNION ALL
    SELECT 'enrollment_no_schedule', count(*), count_if(NOT EXISTS (FROM course_schedule s WHERE s.id = e.schedule_id))
    FROM enrollment e
    UNION ALL
    SELECT 'attendance_no_schedule', count(*), count_if(NOT EXISTS (FROM course_schedule s WHERE s.id = a.schedule_id))
    FROM course_attendance a
)
SELECT rule_name, checked, coalesce(failed, 0)::BIGINT AS failed FROM checks
