"""Structured Streaming jobs.

Each is a ``StreamJob`` over streaming DataFrames from any source. Beside it stands a function of a session and the
archive's folder, which streams the archived tables through the job and returns where it ends up.
"""
