"""The normalized warehouse: tables, constraints, the audit log and maintenance jobs."""
