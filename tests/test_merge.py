"""Keyed merge laws: replay, batch splits and order do not change the state."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riftstats.operators.merge import merge_by_key, seq_of

SCHEMA = "k string, landed_at long, row_id long, up int, frozen int"

records = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 3), st.integers(0, 1000),
              st.one_of(st.none(), st.integers(-5, 5)), st.integers(-5, 5)),
    min_size=1, max_size=12, unique_by=lambda r: r[2],
)


def merge(spark, rows, state=None):
    df = spark.createDataFrame(rows, SCHEMA)
    return merge_by_key(df, ["k"], ["up"], ["frozen"], seq_of("landed_at", "row_id"), state)


def plain(df):
    return sorted((tuple(r) for r in df.select("k", "up", "frozen").collect()), key=repr)


def expected(rows):
    out = {}
    for k, landed, row_id, up, frozen in sorted(rows, key=lambda r: (r[1], r[2])):
        if k in out:
            out[k] = (k, up, out[k][2])
        else:
            out[k] = (k, up, frozen)
    return sorted(out.values(), key=repr)


@settings(max_examples=8, deadline=None)
@given(records, st.integers(0, 12))
def test_merge_laws(spark, rows, cut):
    whole = merge(spark, rows)
    assert plain(whole) == expected(rows)
    # Two batches in either order equal one merge; replaying the second changes nothing.
    first, second = rows[:cut], rows[cut:]
    if first and second:
        a = merge(spark, second, merge(spark, first))
        b = merge(spark, first, merge(spark, second))
        assert plain(a) == plain(whole) == plain(b)
        assert plain(merge(spark, second, a)) == plain(whole)


def test_updated_takes_null_and_frozen_keeps_first(spark):
    rows = [("p", 1, 1, 10, 81), ("p", 2, 2, None, 90)]
    assert plain(merge(spark, rows)) == [("p", None, 81)]


def test_partitioning_does_not_matter(spark):
    rows = [("k%d" % (i % 7), i % 3, i, i, -i) for i in range(200)]
    df = spark.createDataFrame(rows, SCHEMA)
    one = merge_by_key(df.repartition(1), ["k"], ["up"], ["frozen"], seq_of("landed_at", "row_id"))
    many = merge_by_key(df.repartition(13, F.col("row_id")), ["k"], ["up"], ["frozen"], seq_of("landed_at", "row_id"))
    assert plain(one) == plain(many) == expected(rows)
