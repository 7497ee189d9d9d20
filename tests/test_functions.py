"""Column functions on hand-made values, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riftstats.functions.numbers import clean_double, clean_int, clean_string, thousands
from riftstats.functions.scores import best_of_from_score, flat_game_urls, score_pair, series_game_urls
from riftstats.functions.text import clean_text, sanitize_file_name
from riftstats.operators.extract import creep_score, kda_parts, match_link
from riftstats.operators.records import duration_mmss, duration_text, ymd_date


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


CLEAN_CASES = [
    (None, None, None, None),
    ("", None, None, None),
    (" - ", None, None, None),
    (" 42 ", "42", 42, 42.0),
    ("-120", "-120", -120, -120.0),
    ("3.5", "3.5", None, 3.5),
    ("32:15", "32:15", 3215, 3215.0),
    ("1:02:03", "1:02:03", None, None),
    ("24.5%", "24.5%", None, None),
    ("1d", "1d", None, None),
    ("\t7 ", "7", 7, 7.0),
]


def test_clean_values(spark):
    df = one_column(spark, [c[0] for c in CLEAN_CASES])
    got = df.select("v", clean_string(F.col("v")), clean_int(F.col("v")), clean_double(F.col("v"))).collect()
    assert [tuple(r) for r in got] == CLEAN_CASES


SCORE_CASES = [
    # score, (team1, team2), best-of, number of game URLs
    ("2 - 1", (2, 1), 3, 3),
    ("3 - 0", (3, 0), 5, 3),
    ("1 - 1", (1, 1), 1, 2),
    ("0 - 0", (0, 0), -1, 0),
    ("3", (3, 0), None, 3),
    ("2 -", (2, 0), None, 1),
    ("2 - FF", (0, 0), None, 1),
    ("1-2-3", (1, 2), 5, 6),
    (None, (0, 0), None, 1),
]


def test_score_readers(spark):
    df = one_column(spark, [c[0] for c in SCORE_CASES]).withColumn(
        "url", F.lit("https://stats.site.invalid/game/stats/65055/page-summary/"))
    out = df.select(
        score_pair(F.col("v")).alias("p"), best_of_from_score(F.col("v")).alias("bo"),
        F.size(series_game_urls(F.col("url"), F.col("v"))).alias("n"),
    ).collect()
    for (score, pair, bo, n), row in zip(SCORE_CASES, out):
        assert (row.p.team1_score, row.p.team2_score) == pair, score
        assert row.bo == bo, score
        assert row.n == n, score


def test_series_urls_are_consecutive(spark):
    df = spark.createDataFrame([("https://stats.site.invalid/game/stats/65055/page-summary/", "3 - 0"),
                                ("no link here", "2 - 1")], "u string, s string")
    got = [r[0] for r in df.select(series_game_urls(F.col("u"), F.col("s"))).collect()]
    assert got[0] == [f"https://stats.site.invalid/game/stats/{i}/page-game/" for i in (65055, 65056, 65057)]
    assert got[1] == []


def test_flat_game_urls(spark):
    records = [
        '{"g": [["a", "b"], ["c"]]}',
        '{"g": ["a", "a"]}',
        '{"g": null}',
        '{"g": "None"}',
        '{"g": "[[\\"x\\"], [\\"y\\", null]]"}',
        '{"g": "plain-url"}',
        '{}',
    ]
    df = one_column(spark, records)
    got = [r[0] for r in df.select(
        flat_game_urls(F.try_variant_get(F.try_parse_json("v"), "$.g", "variant"))).collect()]
    assert got == [["a", "b", "c"], ["a", "a"], [], [], ["x", "y"], ["plain-url"], []]


def test_durations(spark):
    df = one_column(spark, [1935, 65, 0, None, -5], "int")
    got = [tuple(r) for r in df.select(duration_text(F.col("v")), duration_mmss(F.col("v"))).collect()]
    assert got == [("32:15", 3215), ("1:05", 105), ("0:00", 0), (None, None), ("-1:55", -155)]


def test_kda_and_cs(spark):
    df = spark.createDataFrame([("5/2/9", "287 (8.9)"), ("5/2", ""), ("5/x/9", None), (None, "12")],
                               "k string, c string")
    got = [(r.k.kills, r.k.deaths, r.k.assists, r.c)
           for r in df.select(kda_parts(F.col("k")).alias("k"), creep_score(F.col("c")).alias("c")).collect()]
    assert got == [(5, 2, 9, 287), (0, 0, 0, 0), (0, 0, 0, 0), (0, 0, 0, 12)]


def test_clean_text_keeps_accents(spark):
    composed = "P\u00e9-\u00f1 5.5%"
    decomposed = "Pe\u0301-n\u0303 5.5%"
    df = one_column(spark, ["FB %", "GD@15", "-120", composed, decomposed])
    got = [r[0] for r in df.select(clean_text(F.col("v"))).collect()]
    assert got == ["FB ", "GD15", "120", "P\u00e9\u00f1 5.5", "Pe\u0301n\u0303 5.5"]


def test_sanitize_file_name(spark):
    df = one_column(spark, ["Cup 2025: A/B?", 'a\\b*c"d<e>f|g'])
    got = [r[0] for r in df.select(sanitize_file_name(F.col("v"))).collect()]
    assert got == ["Cup 2025_ A_B_", "a_b_c_d_e_f_g"]


def test_match_link(spark):
    df = one_column(spark, [" ../game/stats/100/page-game/ "])
    assert df.select(match_link(F.col("v"))).first()[0] == "https://stats.site.invalid/game/stats/100/page-summary/"


@pytest.mark.parametrize("text,expected", [("2024-3-9", "2024-03-09"), ("2024-03-09", "2024-03-09"),
                                           ("2024-02-30", None), ("2025", None), ("2024-1-8 10:00", None)])
def test_ymd_date(spark, text, expected):
    got = one_column(spark, [text]).select(ymd_date(F.col("v")).cast("string")).first()[0]
    assert got == expected


def test_thousands(spark):
    got = [r[0] for r in one_column(spark, ["61.2k", " 7K ", "n/a", None]).select(thousands(F.col("v"))).collect()]
    assert got == [61.2, 7.0, None, None]
