"""Deterministic train/holdout split for model evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_EVERY = 5


def held_out() -> Column:
    """Flag every fifth node id as held out. These nodes are scored but excluded from training."""
    return (F.col("node_id") % HOLDOUT_EVERY == 0).alias("held_out")
