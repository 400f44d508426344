"""Data quality reports on records that a non-strict load skips, merges, rejects or can't label."""
