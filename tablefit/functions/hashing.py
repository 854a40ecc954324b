"""Seeded, repeatable uniform draws from a row key.

``randomSplit`` depends on how the input is partitioned and ordered, so the
same call can put a row on different sides on two runs. A draw computed from
the row's key alone is the same on every run, every partitioning and every
engine: u is the first 8 hex digits of md5 of ``"<seed>:<key>"`` read as an
unsigned 32-bit integer, divided by 2^32.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def unit_draw(key: Column | str, seed: int) -> Column:
    """A draw in [0, 1) from ``key``: md5 of ``"<seed>:<key>"``, first 32 bits over 2^32."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def is_test_row(key: Column | str, seed: int = 42, test_share: float = 0.2) -> Column:
    """True when the key's draw falls in the top ``test_share`` of [0, 1)."""
    return unit_draw(key, seed) >= F.lit(1.0 - test_share)
