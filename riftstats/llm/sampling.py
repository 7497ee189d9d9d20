"""Training samples of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, those whose ``key`` has the lowest hash.

    On a large table most rows are passed over before the ranking, so what
    tasks send on stays near ``limit`` rows however many tasks there are.
    """
    place = F.pmod(F.xxhash64(key), F.lit(1 << 40))
    share = min(1.0, 4 * limit / max(rows.count(), 1))
    return rows.where(place < int(share * (1 << 40))).orderBy(place, key).limit(limit)
