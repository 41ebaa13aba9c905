"""Jobs that export data to files and database tables."""
