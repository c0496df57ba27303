"""Repeatable random samples and splits.

A row's draw is a hash of its identity and the seed. Unlike ``sample`` and ``randomSplit``, the
outcome stays the same when the input is partitioned differently, as happens between two jobs of a
cluster that has grown in the meantime. The parts of a split therefore never overlap.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermill.functions import ColumnOrName
from tiermill.functions.numbers import bucketize


def uniform_draw(identity: ColumnOrName, seed: int) -> Column:
    """A number from 0 to below 1, evenly distributed and independent between identities."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), identity), 11) / 2.0**53


def sample(
    df: DataFrame, fraction: float, identity: ColumnOrName, seed: int = 42
) -> DataFrame:
    """Keep each row with probability ``fraction``; rows of one identity stay or go together."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie from 0 to 1, not {fraction}")
    return df.where(uniform_draw(identity, seed) < fraction)


def split_label(
    weights: Mapping[str, float], identity: ColumnOrName, seed: int = 42
) -> Column:
    """The name of the part that a row falls in, with chances in proportion to the weights."""
    if min(weights.values()) < 0 or not any(weights.values()):
        raise ValueError(f"weights must not be negative or all zero: {dict(weights)}")
    total = sum(weights.values())
    bounds = {
        name: reached / total
        for name, reached in zip(weights, accumulate(weights.values()))
    }
    last, _ = bounds.popitem()
    return bucketize(uniform_draw(identity, seed), bounds, otherwise=last)
