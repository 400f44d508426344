"""Structured Streaming jobs that update tables as files, records and requests arrive.

None of them sets a watermark, because late-arriving registry data must never be dropped.
"""
