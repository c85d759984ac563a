"""Migration of data that predates the feeds: legacy exports and manually maintained extracts."""
