"""Deterministic, layout-independent row hashing for reproducible splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def unit_hash(key: Column, seed: int) -> Column:
    """u in [0, 1): the first 8 hex digits of MD5('<seed>:<key>') read as an
    unsigned integer and divided by 2^32.

    The value depends only on the seed and the key, never on partitioning,
    row order or other rows, so a split built on it is the same on any
    cluster layout, and copies of a row always fall on the same side.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def utc_instant(day: str) -> Column:
    """Midnight UTC of a ``YYYY-MM-DD`` day as a timestamp literal, the same
    instant whatever the session time zone."""
    return F.lit(f"{day}T00:00:00Z").cast("timestamp")
