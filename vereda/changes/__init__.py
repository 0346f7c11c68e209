"""Apply batches of insert, update and delete calls with the same result as sequential execution."""
