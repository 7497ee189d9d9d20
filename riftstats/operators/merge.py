"""Keyed merges of landed records into staging state.

Every staging table is keyed, and each column has a policy:

* *updated* columns take the value of the latest record, even NULL;
* *frozen* columns keep the value of the first record ever seen.

Order is an explicit sequence column (for example ``(landed_at, row_id)``),
never file or partition order.  One aggregation implements all merges::

    state.unionByName(incoming)
         .groupBy(key)
         .agg(min_by(struct(frozen), seq), max_by(struct(updated), seq))

``min_by``/``max_by`` are declarative aggregates, so Spark combines them
map-side before the shuffle: a key that holds a third of all rows is reduced
to one partial row per task before it moves.  Because the result depends only
on the set of (record, seq) pairs, merging is associative, commutative and
idempotent: replaying a batch, splitting it in two or merging in any order
gives the same state.  To keep that property across stored versions, the
state keeps the sequence of its first and last record (``_first_seq``,
``_last_seq``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST_SEQ = "_first_seq"
LAST_SEQ = "_last_seq"


def seq_of(*columns: str) -> Column:
    """An orderable sequence made of ``columns`` (compared left to right)."""
    return F.struct(*[F.col(c) for c in columns])


def merge_by_key(
    records: DataFrame,
    key: Sequence[str],
    updated: Sequence[str],
    frozen: Sequence[str],
    seq: Column,
    state: DataFrame | None = None,
) -> DataFrame:
    """Merge ``records`` (ordered by ``seq``) into ``state``, one row per key.

    ``state`` must be a previous result of this function (it carries
    ``_first_seq``/``_last_seq``).  The result has the key, the frozen and the
    updated columns plus the two sequence columns.
    """
    key, updated, frozen = list(key), list(updated), list(frozen)

    def packed(c: Sequence[str]) -> Column:
        # An empty policy still needs a struct to carry through the aggregate.
        return F.struct(*c) if c else F.struct(F.lit(None).cast("int").alias("_none"))

    rec = records.select(
        *key,
        packed(frozen).alias("_frozen"),
        packed(updated).alias("_updated"),
        seq.alias(FIRST_SEQ),
        seq.alias(LAST_SEQ),
    )
    if state is not None:
        rec = state.select(
            *key,
            packed(frozen).alias("_frozen"),
            packed(updated).alias("_updated"),
            F.col(FIRST_SEQ),
            F.col(LAST_SEQ),
        ).unionByName(rec)
    merged = rec.groupBy(*key).agg(
        F.min_by("_frozen", FIRST_SEQ).alias("_frozen"),
        F.max_by("_updated", LAST_SEQ).alias("_updated"),
        F.min(FIRST_SEQ).alias(FIRST_SEQ),
        F.max(LAST_SEQ).alias(LAST_SEQ),
    )
    return merged.select(
        *key,
        *[F.col(f"_frozen.{c}").alias(c) for c in frozen],
        *[F.col(f"_updated.{c}").alias(c) for c in updated],
        FIRST_SEQ,
        LAST_SEQ,
    )


def combine_states(states: Sequence[DataFrame], key: Sequence[str], updated: Sequence[str], frozen: Sequence[str]) -> DataFrame:
    """Merge states produced by ``merge_by_key`` (same key, policies and kind of sequence) in one aggregation."""
    key, updated, frozen = list(key), list(updated), list(frozen)
    cols = [*key, *frozen, *updated, FIRST_SEQ, LAST_SEQ]
    merged = reduce(DataFrame.unionByName, [s.select(*cols) for s in states]).groupBy(*key).agg(
        F.min_by(F.struct(*frozen), FIRST_SEQ).alias("_frozen") if frozen else F.lit(None).alias("_frozen"),
        F.max_by(F.struct(*updated), LAST_SEQ).alias("_updated") if updated else F.lit(None).alias("_updated"),
        F.min(FIRST_SEQ).alias(FIRST_SEQ),
        F.max(LAST_SEQ).alias(LAST_SEQ),
    )
    return merged.select(
        *key,
        *[F.col(f"_frozen.{c}").alias(c) for c in frozen],
        *[F.col(f"_updated.{c}").alias(c) for c in updated],
        FIRST_SEQ,
        LAST_SEQ,
    )
