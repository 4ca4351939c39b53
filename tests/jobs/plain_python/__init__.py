"""Naive reference implementations of jobs with no SQL equivalent. Each is named after its job and returns its rows."""
