"""Storage for job outputs: scratch tables and published snapshots."""
