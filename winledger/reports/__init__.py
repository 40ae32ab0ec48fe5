"""Business reports. Each takes staging or analytics tables, persisted or not, and returns a DataFrame."""
