"""Compare workflow definitions with their runs: schedules, dependencies and passed values."""
