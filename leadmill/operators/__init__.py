"""Reusable DataFrame operators shared by the jobs. None of them writes to the warehouse."""
