"""Reports: the published views and the metrics for each dashboard page."""
