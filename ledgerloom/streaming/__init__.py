"""Streaming jobs that update stored tables exactly once and accept arbitrarily late data.

Each ``follow_*`` function starts a query on any streaming DataFrame and stores its checkpoint and
output in one directory. ``live`` connects the jobs to a data directory or a landing area.
"""
