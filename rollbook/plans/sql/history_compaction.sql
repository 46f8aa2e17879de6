SELECT DISTINCT * FROM attendance_history
