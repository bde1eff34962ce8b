"""Structured Streaming jobs.

Each job processes the data that has arrived since its last run and then exits, so it can run on a
schedule. Its checkpoint and tables are stored under one output folder. Rerun it with the same
folder to resume, whether or not the previous run finished.
"""
