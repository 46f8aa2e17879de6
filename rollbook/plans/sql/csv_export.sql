SELECT * REPLACE (
    nullif(name, '') AS name, nullif(course_days, '') AS course_days, nullif(academic_year, '') AS academic_year,
    semester::VARCHAR AS semester, strftime(start_dt, '%d-%b-%y') AS start_dt, strftime(end_dt, '%d-%b-%y') AS end_dt,
    strftime(enroll_dt, '%d-%b-%y') AS enroll_dt, strftime(attend_dt, '%d-%b-%y') AS attend_dt
), NOT regexp_matches(concat(name, course_days, academic_year), '[\r\n]')
    AND NOT contains(concat(id, course_id, lecturer_id, student_id, schedule_id, semester), '-') AS loadable
FROM ${plans/source_rows}
WHERE coalesce(year(least(start_dt, end_dt, enroll_dt, attend_dt)) >= 1970
    AND year(greatest(start_dt, end_dt, enroll_dt, attend_dt)) <= 2069, true)
