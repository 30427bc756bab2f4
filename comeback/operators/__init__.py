"""Operators: functions that transform DataFrames or compute the summary statistics a step needs.

Two conventions guard against data skew when one user accounts for a large share of a log. Every log is
aggregated to one row per user and day *before* it is joined, and "first row" uses an aggregate rather than
a window, so partial aggregation shrinks hot keys before the shuffle.
"""
