"""Audits, reports and models over the lake. Each takes DataFrames and returns a DataFrame."""
