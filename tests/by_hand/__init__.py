"""Row-by-row Python reference implementations of the jobs that cannot be expressed in SQL. Not built to scale."""
