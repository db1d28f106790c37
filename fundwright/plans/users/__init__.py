"""Service users, loaded from nested JSON extracts."""
