"""Cleaning stage: cast, trim, filter to the study period and deduplicate raw rows."""
