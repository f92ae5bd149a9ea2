"""The batch jobs.

A module holds transformations from DataFrames to a DataFrame, and the job that runs them: a
function of the session and the source location that reads, writes and returns the result.
"""
