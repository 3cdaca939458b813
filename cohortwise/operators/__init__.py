"""Analytic operators: functions from input DataFrames to a result DataFrame."""
