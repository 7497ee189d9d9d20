"""Typing landed records: players, teams, tournaments and series, odd values included."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from riftstats.operators import records as R


def landed(spark, records):
    rows = [(i + 1, f"2024-01-0{i + 1} 00:00:00", r) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, "row_id long, landed_at string, record string").withColumn(
        "landed_at", F.col("landed_at").cast("timestamp_ntz"))


def player(**values):
    base = {k: "1" for k in R.PLAYER_KEYS}
    base.update(name="Ash", season="S15", split="Spring", link="./p/1/", country="KR")
    base.update(values)
    return base


def test_player_typing_rules(spark):
    missing = player()
    del missing["kda"], missing["winrate"]
    records = [
        json.dumps(player(winrate=" 55.0% ", dmg_pct="24.5%", games="3.5", csm="32:15", gpm="-", kp=None)),
        json.dumps(missing),
        "not json at all",
    ]
    typed = {r.row_id: r for r in R.type_player_records(landed(spark, records)).collect()}
    first = typed[1]
    assert first.winrate == 55.0
    assert first.dmg_pct is None          # dmg_pct keeps its % and does not read
    assert first.games is None            # 3.5 is not an integer
    assert first.csm == 3215.0            # one clock colon is deleted
    assert first.gpm is None and first.kp is None
    second = typed[2]
    assert second.kda == 0.0              # a missing metric reads as zero ...
    assert second.winrate is None         # ... except the stripped percent columns
    assert typed[3].name is None


def test_raw_fields_tell_missing_from_null(spark):
    rec = player(name="  Padded ")
    rec["kp"] = None
    del rec["csm"]
    raw = {r.row_id: r for r in R.raw_player_fields(landed(spark, [json.dumps(rec), "[1, 2]"])).collect()}
    assert raw[1].name == "  Padded " and raw[1].kp is None and raw[1].missing_keys == ["csm"]
    assert raw[1].corrupt is None
    assert raw[2].name is None and raw[2].corrupt == "[1, 2]"


def team(**values):
    base = {k: "1" for k in R.TEAM_SITE_KEYS}
    base.update(name="Owls ", region="EUW", season="S15", split="Spring", gameDuration="32:15", winrate="51.0%")
    base.update(values)
    return base


def test_team_typing_is_strict(spark):
    records = [json.dumps(team()), json.dumps(team(GPM="1,204", FBpercent="n/a")), json.dumps(team(**{"k:d": "-"}))]
    typed = {r.row_id: r for r in R.type_team_records(landed(spark, records)).collect()}
    assert typed[1].name == "Owls " and typed[1].game_duration == 3215 and typed[1].winrate == 51.0
    assert typed[1].bad_columns == []
    assert typed[2].gpm is None and typed[2].bad_columns == ["gpm", "fb_pct"]
    assert typed[3].kda is None and typed[3].bad_columns == []


def test_tournament_elements(spark):
    body = json.dumps([
        {"trname": " Cup ", "region": "EUW", "nbgames": 23.7, "avgtime": 1935, "firstgame": "2024-3-9"},
        {"trname": "Other", "nbgames": "12", "avgtime": "19.5", "lastgame": None},
    ])
    docs = spark.createDataFrame([(1, "S15", body), (2, "S15", '{"not": "a list"}')],
                                 "doc_id long, season string, body string").withColumn(
        "landed_at", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    el = R.tournament_elements(docs)
    typed = sorted(R.type_tournament_elements(el).collect(), key=lambda r: r.pos)
    assert [r.doc_id for r in typed] == [1, 1]
    assert typed[0].tournament_name == "Cup" and typed[0].number_of_games == 23
    assert typed[0].game_duration == 3215 and str(typed[0].first_game) == "2024-03-09"
    assert typed[1].number_of_games == 12 and typed[1].game_duration is None and typed[1].region is None


def test_match_typing(spark):
    rec = {"match_name": "A vs B", "tournament": "Cup", "team1": "A", "score": "2 - FF", "date": "2024-1-8",
           "BO": 3, "game_urls": [["u1", "u2"], ["u3"]]}
    typed = R.type_match_records(landed(spark, [json.dumps(rec)])).first()
    assert typed.team2 == "" and typed.match_url == "" and typed.winner is None
    assert (typed.team1_score, typed.team2_score) == (0, 0)
    assert str(typed.date) == "2024-01-08" and typed.bo == 3 and typed.game_urls == ["u1", "u2", "u3"]
