"""Month-over-month change analysis for leads and establishments."""
