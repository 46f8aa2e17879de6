WITH lists AS (SELECT *, coalesce(string_split(course_days, ','), [NULL]) AS items FROM course_schedule)
SELECT s.id AS schedule_id, generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS course_day,
    course_id, lecturer_id, start_dt, end_dt, coalesce(name, '') AS name
FROM lists s LEFT JOIN course c ON c.id = s.course_id
