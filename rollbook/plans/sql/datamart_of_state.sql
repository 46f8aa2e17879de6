-- The datamart of "state", the rows of all four tables, which the enclosing statement defines.
WITH course AS (SELECT * FROM state WHERE source_table = 'course'),
    course_schedule AS (SELECT * FROM state WHERE source_table = 'schedule'),
    enrollment AS (SELECT * FROM state WHERE source_table = 'enrollment'),
    course_attendance AS (SELECT * FROM state WHERE source_table = 'course_attendance')
SELECT * FROM ${plans/attendance_datamart}
