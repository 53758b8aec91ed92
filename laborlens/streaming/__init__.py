"""Structured Streaming jobs: daily timesheet hours, and the roster history fed
by arriving snapshot files."""
