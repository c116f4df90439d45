"""Structured Streaming jobs for the recurring checks.

Each job takes a streaming DataFrame and an output folder, processes the available input, and returns its output
table. Progress is checkpointed in the output folder, so the next scheduled run or a restart after a crash resumes
without losing or duplicating rows.

If `every` is set, the job instead runs with that trigger interval until it is stopped. The two jobs that detect
inactivity (missing hours and stale jobs) take the current time as an argument, so they always run once per call.
"""
