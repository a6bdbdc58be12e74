"""Approximate aggregates and sampling as single-pass, mergeable aggregates.

All of these are built-in partial aggregates (HyperLogLog++, the Greenwald-
Khanna quantile summary) or per-row Bernoulli draws, so they run map-side,
merge across partitions and never gather a group into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_signature(cols: list[Column]) -> Column:
    """A struct that tells (null, 5) apart from (5, null) when hashed.

    Hashing skips null fields, so every field is paired with its null flag.
    """
    fields = []
    for i, c in enumerate(cols):
        fields += [c.isNull().alias(f"n{i}"), c.alias(f"v{i}")]
    return F.struct(*fields)


def distinct_estimate(cols: list[Column], relative_sd: float = 0.01) -> Column:
    """HyperLogLog++ estimate of distinct tuples of ``cols`` (as a double).

    The tuple is first reduced to one 64-bit hash, so the sketch hashes a
    long instead of walking a wide struct; at 2^64 the extra collisions are
    far below the sketch's own error.
    """
    return F.approx_count_distinct(F.xxhash64(null_safe_signature(cols)),
                                   rsd=relative_sd).cast("double")


def quantiles(col: Column, probabilities: list[float], accuracy: int = 10_000) -> Column:
    """Approximate quantiles; rank error at most n / accuracy (values from the data)."""
    return F.percentile_approx(col, probabilities, accuracy)


def bernoulli_sample(df: DataFrame, fraction: float | Column, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    ``fraction`` may be a column, which gives a stratified sample in one pass
    (for example a per-group rate looked up from a map literal).
    """
    rate = F.lit(float(fraction)) if isinstance(fraction, (int, float)) else fraction
    return df.where(F.rand(seed) < rate)
