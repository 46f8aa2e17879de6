"""Attendance analytics beyond the two standard reports: by student, lecturer, course, timetable and contact."""
