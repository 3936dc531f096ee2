"""Structured Streaming jobs over a topic: landing, restartable landing, de-duplication,
running counts and a current-profile table."""
