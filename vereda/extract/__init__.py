"""Extract eight flat raw tables from API responses and source files."""
