"""Structured Streaming jobs that process new files as they arrive in source directories.

Votes can arrive months late and must all be counted, so no job sets a watermark. Spark's state store therefore holds
only the leaderboard totals. State that grows over time is appended to stored tables instead. Previously seen keys
are partitioned by month, and each micro-batch reads only the months that its rows fall into.
"""
