"""Batch jobs that take DataFrames and write tables to an output directory. Rerunning a job overwrites its output."""
