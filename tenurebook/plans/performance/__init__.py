"""Sales performance reports by tenure, team, location and time."""
