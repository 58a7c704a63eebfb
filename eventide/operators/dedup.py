"""Keeping one row per identity: the first or the last arrival.

Written as aggregates (``min_by`` / ``max_by`` over the arrival order), not as
``row_number`` windows: aggregates combine partially before the shuffle, so an
identity repeated millions of times costs one row per task instead of one
task holding all its copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, identity: list[str], order: list[str], last: bool) -> DataFrame:
    names = df.columns
    rank = F.struct(*[F.col(c) for c in order])
    row = F.struct(*[F.col(c) for c in names])
    pick = F.max_by(row, rank) if last else F.min_by(row, rank)
    return df.groupBy(*[F.col(c).alias(f"_id_{i}") for i, c in enumerate(identity)]) \
        .agg(pick.alias("_row")).select("_row.*")


def first_arrival(df: DataFrame, identity: list[str], order: list[str]) -> DataFrame:
    """One row per ``identity``: the first in ``order``, all columns unchanged."""
    return _pick(df, identity, order, last=False)


def last_arrival(df: DataFrame, identity: list[str], order: list[str]) -> DataFrame:
    """One row per ``identity``: the last in ``order``, all columns unchanged."""
    return _pick(df, identity, order, last=True)
