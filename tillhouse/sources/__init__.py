"""Readers for input tables, folders of raw files, workbooks and PDF reports."""
