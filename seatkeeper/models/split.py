"""Deterministic train/holdout split for model evaluation."""

from pyspark.sql import Column

from seatkeeper.functions.columns import deterministic_uniform

HELD_OUT_SHARE = 0.2


def held_out(group_col: str) -> Column:
    """Flag all rows for a reproducible 20% sample of the students or schools in `group_col`."""
    return deterministic_uniform("held out", group_col) < HELD_OUT_SHARE
