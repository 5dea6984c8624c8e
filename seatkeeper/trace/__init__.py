"""Debugging views that show the rows each rule keeps, or the values before and after it is applied.

Use these views to trace how a step affected a row. They are built from the same expressions and
lookups as the plans, so the two stay in sync.
"""
