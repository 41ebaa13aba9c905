"""Parse landed files, logs and API responses into typed rows."""
