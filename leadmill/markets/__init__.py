"""Market sizing and comparison by location, activity and company."""
