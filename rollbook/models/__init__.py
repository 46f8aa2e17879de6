"""Attendance and change volume models. Feature engineering and training run in Spark; scoring is plain SQL."""
