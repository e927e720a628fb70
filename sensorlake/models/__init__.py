"""Models trained on the hourly history."""
