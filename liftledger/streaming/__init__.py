"""Structured Streaming jobs. None uses a watermark, because workouts may be logged months late."""
