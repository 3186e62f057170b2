"""Structured Streaming jobs.

Each job stores its checkpoint and output under one folder. Restarting with the same folder resumes
after the last committed micro-batch, without losing or duplicating rows. By default a job processes
all available data and stops; with a trigger `interval` such as '1 minute' it keeps running.
"""
