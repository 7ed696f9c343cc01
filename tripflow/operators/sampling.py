"""Sampling operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1_000_000_000


def keyed_bernoulli(key: str | Column, fraction: float, seed: int) -> Column:
    """True for a repeatable ``fraction`` of keys: a hash of (seed, key) decides.

    The decision depends on the key and the seed only, so the same input
    gives the same sample on any partitioning or cluster size.
    """
    k = F.col(key) if isinstance(key, str) else key
    bucket = F.pmod(F.xxhash64(F.lit(seed), k), F.lit(_BUCKETS))
    return bucket < F.lit(int(round(fraction * _BUCKETS)))


def keyed_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample of rows by their key, repeatable on any layout."""
    return df.where(keyed_bernoulli(key, fraction, seed))
