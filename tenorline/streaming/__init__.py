"""Streaming jobs. Each takes ``(stream, inputs, target, interval)`` and returns the started query.

No job uses a watermark, because a revision can apply to a date decades ago and can itself arrive
weeks late. Results are independent of arrival order, duplicates and batch boundaries, and a job
restarted on the same target resumes where it stopped.
"""
