"""Reports over the staged game records: champions, sides, players, teams, trends.

All of these are aggregations, windows and joins over the staging state.
Aggregations combine map-side before their shuffle, so a champion picked in
nearly every game (a hot key) is reduced per task first; distinct counts are
planned by Spark as two aggregations whose first one is keyed by the pair,
which spreads a hot champion over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riftstats.functions.numbers import thousands
from riftstats.operators import graph as G
from riftstats.operators.ranking import global_rank, rolling_sums
from riftstats.plans import state as ST
from riftstats.plans import warehouse as W
from riftstats.plans.staging import GAME_SERIES_SQL, MATCH_STATE_SQL, PLAYER_GAME_STATE_SQL, TEAM_GAME_STATE_SQL
from riftstats.plans.warehouse import PLAYER_GAME_STATS_SQL
from riftstats.plans.landing import TOURNAMENT_STATE_SQL

# Rolling form: the current line and this many before it.
ROLLING_PREVIOUS = 4
WIN = "WIN"


def _rate(wins: Column, total: Column) -> Column:
    return F.lit(100.0) * wins / total


def _kda(kills: Column, deaths: Column, assists: Column) -> Column:
    return (kills + assists) / F.greatest(deaths, F.lit(1))


# ---------------------------------------------------------------------------
# Player performance and champions


def player_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per player and tournament: games, wins, win rate, averages and KDA over staged game lines."""
    stats = W.load_player_game_stats(spark, folder)
    series = W.game_series(ST.staged_matches(spark, folder)).select("game_url", "tournament_name")
    lines = stats.join(series, "game_url")
    agg = lines.groupBy("tournament_name", "player_name").agg(
        F.count("*").alias("games"),
        F.count_if(F.col("result") == WIN).alias("wins"),
        F.avg("kills").alias("avg_kills"), F.avg("deaths").alias("avg_deaths"),
        F.avg("assists").alias("avg_assists"), F.avg("cs").alias("avg_cs"),
        F.sum("kills").alias("_k"), F.sum("deaths").alias("_d"), F.sum("assists").alias("_a"),
    )
    return agg.select(
        "tournament_name", "player_name", "games", "wins", _rate(F.col("wins"), F.col("games")).alias("win_rate"),
        "avg_kills", "avg_deaths", "avg_assists", "avg_cs",
        _kda(F.col("_k"), F.col("_d"), F.col("_a")).alias("kda"),
    )


def champion_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Games, wins and win rate per champion (``player_name`` NULL) and per player and champion."""
    lines = W.load_player_game_stats(spark, folder).filter(F.col("result").isNotNull())
    rolled = lines.rollup("champion", "player_name").agg(
        F.count("*").alias("games"), F.count_if(F.col("result") == WIN).alias("wins"),
        F.grouping_id().alias("_level"),
    ).filter(F.col("_level") < 3)
    return rolled.select("champion", "player_name", "games", "wins",
                         _rate(F.col("wins"), F.col("games")).alias("win_rate"))


def champion_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Per champion: sides picking it, sides banning it, and the share of games it was in."""
    sides = ST.staged_team_games(spark, folder)
    total = sides.agg(F.count_distinct("game_url").alias("_g"))

    def named(arr: Column) -> Column:
        return F.filter(F.array_distinct(arr), lambda c: c.isNotNull() & (c != ""))

    tagged = F.concat(
        F.transform(named(F.col("picks")), lambda c: F.struct(c.alias("champion"), F.lit(1).alias("_p"), F.lit(0).alias("_b"))),
        F.transform(named(F.col("bans")), lambda c: F.struct(c.alias("champion"), F.lit(0).alias("_p"), F.lit(1).alias("_b"))),
    )
    per = sides.select("game_url", F.explode(tagged).alias("t")).select("game_url", "t.*").groupBy("champion").agg(
        F.sum("_p").alias("picks"), F.sum("_b").alias("bans"), F.count_distinct("game_url").alias("games"))
    out = per.withColumn("_k", F.lit(0)).join(F.broadcast(total.withColumn("_k", F.lit(0))), "_k")
    return out.select("champion", F.col("picks").cast("long").alias("picks"), F.col("bans").cast("long").alias("bans"),
                      "games", (F.lit(100.0) * F.col("games") / F.col("_g")).alias("presence"))


def champion_synergy(spark: SparkSession, folder: str) -> DataFrame:
    """Games and win rate of every pair of champions picked together on one side.

    Pairs come from each side's own pick list (at most a handful of names),
    so the pairing never spans rows.
    """
    sides = ST.staged_team_games(spark, folder)
    names = F.array_sort(F.filter(F.array_distinct("picks"), lambda c: c.isNotNull() & (c != "")))
    s = sides.select("result", names.alias("n"))
    idx = F.sequence(F.lit(0), F.size("n") - 1)
    pairs = F.flatten(F.transform(idx, lambda i: F.transform(
        F.slice("n", i + 2, F.greatest(F.size("n"), F.lit(1))), lambda b: F.struct(F.get("n", i).alias("a"), b.alias("b")))))
    p = s.filter(F.size("n") >= 2).select("result", F.explode(pairs).alias("p"))
    agg = p.groupBy(F.col("p.a").alias("champion_a"), F.col("p.b").alias("champion_b")).agg(
        F.count("*").alias("games"), F.count_if(F.col("result") == WIN).alias("wins"))
    return agg.select("champion_a", "champion_b", "games", "wins", _rate(F.col("wins"), F.col("games")).alias("win_rate"))


def patch_pick_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Pick rate of each champion on each game patch."""
    sides = ST.staged_team_games(spark, folder)
    series = W.game_series(ST.staged_matches(spark, folder)).filter(F.col("patch").isNotNull()).select(
        "game_url", "patch")
    games = sides.select("game_url").distinct().join(series, "game_url")
    per_patch = games.groupBy("patch").agg(F.count("*").alias("games_on_patch"))
    picked = sides.select("game_url", F.explode(
        F.filter(F.array_distinct("picks"), lambda c: c.isNotNull() & (c != ""))).alias("champion")).distinct()
    picks = picked.join(series, "game_url").groupBy("patch", "champion").agg(F.count("*").alias("picks"))
    out = picks.join(per_patch, "patch")
    return out.select("patch", "champion", "picks", "games_on_patch",
                      _rate(F.col("picks"), F.col("games_on_patch")).alias("pick_rate"))


# ---------------------------------------------------------------------------
# Sides and objectives


def side_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Blue and red side win rates per year of play."""
    sides = ST.staged_team_games(spark, folder)
    series = W.game_series(ST.staged_matches(spark, folder)).select("game_url", "match_date")
    s = sides.join(series, "game_url")
    agg = s.groupBy(F.year("match_date").alias("year"), "side").agg(
        F.count("*").alias("games"), F.count_if(F.col("result") == WIN).alias("wins"))
    return agg.select("year", "side", "games", "wins", _rate(F.col("wins"), F.col("games")).alias("win_rate"))


def first_objective_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Win rate of sides that did or did not take first blood, and first tower."""
    sides = ST.staged_team_games(spark, folder)
    long = sides.select("result", F.explode(F.array(
        F.struct(F.lit("first_blood").alias("objective"), F.col("first_blood").alias("taken")),
        F.struct(F.lit("first_tower").alias("objective"), F.col("first_tower").alias("taken")),
    )).alias("o"))
    agg = long.groupBy("o.objective", "o.taken").agg(
        F.count("*").alias("sides"), F.count_if(F.col("result") == WIN).alias("wins"))
    return agg.select("objective", "taken", "sides", "wins", _rate(F.col("wins"), F.col("sides")).alias("win_rate"))


# ---------------------------------------------------------------------------
# Teams


def _distinct_teams(matches: DataFrame) -> DataFrame:
    return matches.filter((F.col("team1") != "") & (F.col("team2") != "") & (F.col("team1") != F.col("team2")))


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Series record of every pair of teams that met (names ordered by code point)."""
    m = _distinct_teams(ST.staged_matches(spark, folder))
    pair = m.select(F.least("team1", "team2").alias("team_a"), F.greatest("team1", "team2").alias("team_b"), "winner")
    return pair.groupBy("team_a", "team_b").agg(
        F.count("*").alias("series"),
        F.count_if(F.col("winner") == F.col("team_a")).alias("a_wins"),
        F.count_if(F.col("winner") == F.col("team_b")).alias("b_wins"),
    )


def decided_series(spark: SparkSession, folder: str) -> DataFrame:
    """Staged series with two different teams and a winner that is one of them."""
    m = ST.staged_matches(spark, folder).filter(
        (F.col("team1") != F.col("team2")) & ((F.col("winner") == F.col("team1")) | (F.col("winner") == F.col("team2"))))
    loser = F.when(F.col("winner") == F.col("team1"), F.col("team2")).otherwise(F.col("team1"))
    return m.select("winner", loser.alias("loser"), "date", "match_url", "tournament_name", "match_name")


def team_elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Elo rating of every team over all decided series in date order (start 1500, K 32)."""
    return G.elo_ratings(decided_series(spark, folder))


def team_strength_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Random-walk score of every team over the loser-to-winner graph of decided series."""
    return G.random_walk_scores(decided_series(spark, folder))


def tournament_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and season: tournaments, games, game-weighted mean duration and change.

    Changes compare with the nearest earlier season of the same region, in
    numeric season order.
    """
    t = ST.staged_tournaments(spark, folder)
    seconds = F.floor(F.col("game_duration") / 100) * 60 + F.col("game_duration") % 100
    usable = F.col("game_duration").isNotNull() & F.col("number_of_games").isNotNull() & (F.col("number_of_games") > 0)
    per = t.groupBy("region", "season").agg(
        F.count("*").alias("tournaments"),
        F.sum("number_of_games").cast("long").alias("games"),
        F.sum(F.when(usable, seconds * F.col("number_of_games"))).alias("_weighted"),
        F.sum(F.when(usable, F.col("number_of_games"))).alias("_n"),
    )
    per = per.withColumn("avg_duration_seconds", (F.col("_weighted") / F.col("_n")).cast("double"))
    order = Window.partitionBy("region").orderBy(W.season_number(F.col("season")), "season")
    return per.select(
        "region", "season", "tournaments", "games", "avg_duration_seconds",
        (F.col("games") - F.lag("games").over(order)).alias("games_change"),
        (F.col("avg_duration_seconds") - F.lag("avg_duration_seconds").over(order)).alias("duration_change"),
    )


# ---------------------------------------------------------------------------
# Player form


def player_rolling_form(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's KDA over the current line and the four before it, in series order.

    Lines are ranked per player with a distributed rank and each window is
    summed through an equi-join on (player, rank), so a player with a very
    large number of lines is spread over many tasks.
    """
    lines = ST.staged_player_games(spark, folder)
    series = W.game_series(ST.staged_matches(spark, folder)).select("game_url", "match_date", "match_url")
    joined = lines.join(series, "game_url").select(
        "player_name", "game_url", "champion", "match_date", "match_url", "game_number",
        "kills", "deaths", "assists")
    order = [F.col(c) for c in ("match_date", "match_url", "game_number", "game_url", "champion")]
    ranked = global_rank(joined, ["player_name"], order, "rank")
    sums = rolling_sums(ranked, ["player_name"], "rank", ["kills", "deaths", "assists"], ROLLING_PREVIOUS)
    out = ranked.select("player_name", "rank", "game_url", "champion").join(sums, ["player_name", "rank"])
    return out.select(
        "player_name", "game_url", "champion", F.col("n").cast("int").alias("n"),
        _kda(F.col("sum_kills"), F.col("sum_deaths"), F.col("sum_assists")).alias("rolling_kda"),
    )


# Team form: the current decided series and this many before it.
TEAM_FORM_PREVIOUS = 9


def team_form(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's win rate over its current decided series and the nine before it, in date order.

    Series are ordered per team by date, match URL, tournament and match
    name.  Ranks and window sums are distributed (no task holds a whole
    team's history).
    """
    decided = decided_series(spark, folder)
    sides = decided.select(F.col("winner").alias("team"), F.lit(1).alias("won"), "date", "match_url",
                           "tournament_name", "match_name").unionByName(
        decided.select(F.col("loser").alias("team"), F.lit(0).alias("won"), "date", "match_url",
                       "tournament_name", "match_name"))
    order = [F.col(c) for c in ("date", "match_url", "tournament_name", "match_name")]
    ranked = global_rank(sides, ["team"], order, "rank")
    sums = rolling_sums(ranked, ["team"], "rank", ["won"], TEAM_FORM_PREVIOUS)
    out = ranked.select("team", "rank", "match_name", "tournament_name", "date").join(sums, ["team", "rank"])
    return out.select(
        "team", "match_name", "tournament_name", "date", F.col("n").cast("int").alias("n"),
        F.col("sum_won").alias("wins"), _rate(F.col("sum_won"), F.col("n")).alias("win_rate"),
    )


def player_champion_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Per player: staged lines, distinct champions, the most played one (ties: smallest name) and its share."""
    lines = ST.staged_player_games(spark, folder)
    per = lines.groupBy("player_name", "champion").agg(F.count("*").alias("lines"))
    pool = per.groupBy("player_name").agg(
        F.sum("lines").alias("games"),
        F.count("*").alias("champions"),
        F.min_by("champion", F.struct((-F.col("lines")).alias("l"), F.col("champion").alias("c"))).alias("top_champion"),
        F.max("lines").alias("top_lines"),
    )
    return pool.select("player_name", "games", "champions", "top_champion", "top_lines",
                       _rate(F.col("top_lines"), F.col("games")).alias("top_share"))


# ---------------------------------------------------------------------------
# Approximate answers


def approx_champion_players(spark: SparkSession, folder: str, rsd: float = 0.01,
                            exact_below: int = 1000) -> DataFrame:
    """Distinct players per champion: a HyperLogLog++ estimate, made exact for small champions.

    The sketch keeps the relative error near ``rsd``; champions whose
    estimate is under ``exact_below`` are counted exactly from their
    (champion, player) pairs, which are few by construction.
    """
    lines = ST.staged_player_games(spark, folder).select("champion", "player_name")
    est = lines.groupBy("champion").agg(F.approx_count_distinct("player_name", rsd).alias("estimate"))
    small = est.filter(F.col("estimate") < exact_below).select("champion")
    exact = (lines.filter(F.col("player_name").isNotNull()).join(small, "champion", "left_semi")
             .groupBy("champion").agg(F.count_distinct("player_name").alias("exact")))
    out = est.join(exact, "champion", "left")
    return out.select("champion", F.coalesce("exact", "estimate").cast("long").alias("players"))


def approx_game_kill_quantiles(spark: SparkSession, folder: str,
                               quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Quantiles of total kills per game from a mergeable quantile sketch (rank error 1/accuracy)."""
    sides = ST.staged_team_games(spark, folder)
    totals = sides.groupBy("game_url").agg(F.coalesce(F.sum("kills"), F.lit(0)).alias("total"))
    q = totals.agg(F.percentile_approx("total", list(quantiles), accuracy).alias("q"))
    return q.select(F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in quantiles]).alias("p"), F.col("q").alias("kills")))
                    .alias("z")).select(F.col("z.p").cast("double").alias("p"), F.col("z.kills").cast("int").alias("kills"))


# ---------------------------------------------------------------------------
# Models


def side_features(sides: DataFrame) -> DataFrame:
    """Per side: its end-of-game objectives and those of the opposing side of the same game."""
    own = sides.select(
        "game_url", "team", "side", "result",
        F.col("first_blood").cast("double").alias("first_blood"),
        F.col("first_tower").cast("double").alias("first_tower"),
        F.col("kills").cast("double").alias("kills"), F.col("towers").cast("double").alias("towers"),
        F.col("dragons").cast("double").alias("dragons"), F.col("barons").cast("double").alias("barons"),
        thousands(F.col("gold")).alias("gold_k"),
    )
    stats = ["first_blood", "first_tower", "kills", "towers", "dragons", "barons", "gold_k"]
    # One opposing row per (game, side): the other side's values (smallest team if several).
    opp = own.groupBy("game_url", "side").agg(F.min_by(F.struct(*stats), F.col("team")).alias("o"))
    opp = opp.select("game_url", F.when(F.col("side") == "blue", "red").otherwise("blue").alias("side"),
                     *[F.col(f"o.{c}").alias(f"opp_{c}") for c in stats])
    return own.join(opp, ["game_url", "side"], "left")


def win_probability_model(spark: SparkSession, folder: str, split_at: str = "2025-01-01 00:00:00") -> DataFrame:
    """A side's chance of winning from end-of-game objectives, trained on earlier games.

    Logistic regression (Spark ML) over the side's and the opponent's
    objectives; games first landed before ``split_at`` train it and the
    rest are scored.  Missing values are imputed from the training means.
    """
    from riftstats.operators.models import win_probability

    sides = ST.staged_team_games(spark, folder)
    first = ST.team_game_rows(spark, folder).groupBy("game_url").agg(F.min("landed_at").alias("first_landed"))
    feats = side_features(sides).join(first, "game_url")
    train = feats.filter(ST.cut_before("first_landed", split_at))
    score = feats.filter(~ST.cut_before("first_landed", split_at))
    return win_probability(train, score)


def player_role_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Players grouped into the five roles from their per-game statistics.

    K-means (k = 5) over each player's standardised per-game averages and
    season-line rates; clusters are named by their mean creep score and
    assists (see ``operators.models``).
    """
    from riftstats.operators.models import role_clusters

    lines = ST.staged_player_games(spark, folder)
    per_game = lines.groupBy("player_name").agg(
        F.count("*").alias("games"),
        F.avg("kills").alias("avg_kills"), F.avg("deaths").alias("avg_deaths"),
        F.avg("assists").alias("avg_assists"), F.avg("cs").alias("avg_cs"),
    )
    season = ST.staged_players(spark, folder).groupBy(F.col("name").alias("player_name")).agg(
        F.avg("csm").alias("csm"), F.avg("kp").alias("kp"), F.avg("gpm").alias("gpm"), F.avg("dpm").alias("dpm"))
    return role_clusters(per_game.join(season, "player_name", "left"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what some of these jobs return.

# Win rate of sides by whether they took first blood and first tower.
FIRST_OBJECTIVE_SQL = f"""
WITH state AS ({TEAM_GAME_STATE_SQL}), long AS (
  SELECT 'first_blood' AS objective, first_blood AS taken, result FROM state
  UNION ALL
  SELECT 'first_tower' AS objective, first_tower AS taken, result FROM state
)
SELECT objective, taken, count(*) AS sides, count_if(result = 'WIN') AS wins,
  CAST(100 AS DOUBLE) * count_if(result = 'WIN') / count(*) AS win_rate
FROM long GROUP BY objective, taken
"""

# Picks, bans and share of games of each champion named in any pick or ban list.
CHAMPION_PRESENCE_SQL = f"""
WITH state AS ({TEAM_GAME_STATE_SQL}), total AS (
  SELECT count(DISTINCT game_url) AS g FROM state
), named AS (
  SELECT game_url, unnest(list_distinct(picks)) AS champion, 1 AS is_pick, 0 AS is_ban FROM state
  UNION ALL
  SELECT game_url, unnest(list_distinct(bans)) AS champion, 0 AS is_pick, 1 AS is_ban FROM state
)
SELECT champion, CAST(sum(is_pick) AS BIGINT) AS picks, CAST(sum(is_ban) AS BIGINT) AS bans,
  count(DISTINCT game_url) AS games,
  CAST(100 AS DOUBLE) * count(DISTINCT game_url) / (SELECT g FROM total) AS presence
FROM named WHERE champion IS NOT NULL AND champion <> ''
GROUP BY champion
"""

# Series record of every pair of teams, over staged series (first record of each key).
HEAD_TO_HEAD_SQL = """
WITH t AS (
  SELECT row_id, landed_at,
    CASE WHEN json_exists(record, '$.match_name') THEN json_extract_string(record, '$.match_name') ELSE '' END
      AS match_name,
    CASE WHEN json_exists(record, '$.tournament') THEN json_extract_string(record, '$.tournament') ELSE '' END
      AS tournament_name,
    json_extract_string(record, '$.team1') AS team1,
    CASE WHEN json_exists(record, '$.team2') THEN json_extract_string(record, '$.team2') ELSE '' END AS team2,
    json_extract_string(record, '$.winner') AS winner,
    json_extract_string(record, '$.date') AS d
  FROM match_rows
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN TRY_CAST(strptime(d, '%Y-%m-%d') AS DATE) END AS date
  FROM t
), staged AS (
  SELECT arg_min({'team1': team1, 'team2': team2, 'winner': winner}, {'l': landed_at, 'r': row_id}) AS m
  FROM typed
  WHERE match_name IS NOT NULL AND tournament_name IS NOT NULL AND date IS NOT NULL
  GROUP BY match_name, tournament_name, date
), s AS (
  SELECT m.team1 AS team1, m.team2 AS team2, m.winner AS winner FROM staged
)
SELECT least(team1, team2) AS team_a, greatest(team1, team2) AS team_b, count(*) AS series,
  count_if(winner = least(team1, team2)) AS a_wins, count_if(winner = greatest(team1, team2)) AS b_wins
FROM s WHERE team1 <> '' AND team2 <> '' AND team1 <> team2
GROUP BY least(team1, team2), greatest(team1, team2)
"""

# Games and win rate of every pair of champions picked together on one side.
CHAMPION_SYNERGY_SQL = f"""
WITH state AS ({TEAM_GAME_STATE_SQL}), n AS (
  SELECT result, list_sort(list_distinct(list_filter(picks, lambda c: c IS NOT NULL AND c <> ''))) AS names
  FROM state
), x AS (
  SELECT result, names, unnest(range(1, len(names) + 1)) AS i FROM n
), y AS (
  SELECT result, names, i, unnest(range(i + 1, len(names) + 1)) AS j FROM x
)
SELECT names[i] AS champion_a, names[j] AS champion_b, count(*) AS games,
  count_if(result = 'WIN') AS wins, CAST(100 AS DOUBLE) * count_if(result = 'WIN') / count(*) AS win_rate
FROM y GROUP BY names[i], names[j]
"""

# Blue and red side win rates per year of the game's staged series.
SIDE_WIN_RATES_SQL = f"""
WITH state AS ({TEAM_GAME_STATE_SQL}), series AS ({GAME_SERIES_SQL})
SELECT CAST(year(series.s.date) AS INTEGER) AS year, side, count(*) AS games,
  count_if(result = 'WIN') AS wins, CAST(100 AS DOUBLE) * count_if(result = 'WIN') / count(*) AS win_rate
FROM state JOIN series USING (game_url)
GROUP BY year(series.s.date), side
"""

# Pick rate of each champion on each patch of the games' staged series.
PATCH_PICK_RATES_SQL = f"""
WITH state AS ({TEAM_GAME_STATE_SQL}), series AS ({GAME_SERIES_SQL}), games AS (
  SELECT DISTINCT state.game_url, series.s.patch AS patch
  FROM state JOIN series USING (game_url) WHERE series.s.patch IS NOT NULL
), per_patch AS (
  SELECT patch, count(*) AS games_on_patch FROM games GROUP BY patch
), picked AS (
  SELECT DISTINCT game_url, unnest(list_distinct(picks)) AS champion FROM state
), picks AS (
  SELECT games.patch, picked.champion, count(*) AS picks
  FROM picked JOIN games USING (game_url)
  WHERE picked.champion IS NOT NULL AND picked.champion <> ''
  GROUP BY games.patch, picked.champion
)
SELECT picks.patch AS patch, champion, picks, games_on_patch,
  CAST(100 AS DOUBLE) * picks / games_on_patch AS pick_rate
FROM picks JOIN per_patch USING (patch)
"""

# Per player and tournament over the staged lines whose game belongs to a staged series.
PLAYER_PERFORMANCE_SQL = f"""
WITH stats AS ({PLAYER_GAME_STATS_SQL}), series AS ({GAME_SERIES_SQL})
SELECT series.s.tournament_name AS tournament_name, player_name, count(*) AS games,
  count_if(result = 'WIN') AS wins, CAST(100 AS DOUBLE) * count_if(result = 'WIN') / count(*) AS win_rate,
  avg(kills) AS avg_kills, avg(deaths) AS avg_deaths, avg(assists) AS avg_assists, avg(cs) AS avg_cs,
  CAST(sum(kills) + sum(assists) AS DOUBLE) / greatest(sum(deaths), 1) AS kda
FROM stats JOIN series USING (game_url)
GROUP BY series.s.tournament_name, player_name
"""

# Games, wins and win rate per champion (player_name NULL) and per player and champion.
CHAMPION_WIN_RATES_SQL = f"""
WITH stats AS ({PLAYER_GAME_STATS_SQL})
SELECT champion, player_name, count(*) AS games, count_if(result = 'WIN') AS wins,
  CAST(100 AS DOUBLE) * count_if(result = 'WIN') / count(*) AS win_rate
FROM stats WHERE result IS NOT NULL
GROUP BY ROLLUP (champion, player_name)
HAVING GROUPING(champion) = 0
"""

# Each team's win rate over its current decided series and the nine before it.
TEAM_FORM_SQL = f"""
WITH staged AS ({MATCH_STATE_SQL}), decided AS (
  SELECT winner, CASE WHEN winner = team1 THEN team2 ELSE team1 END AS loser, date, match_url,
    tournament_name, match_name
  FROM staged WHERE team1 <> team2 AND (winner = team1 OR winner = team2)
), sides AS (
  SELECT winner AS team, 1 AS won, date, match_url, tournament_name, match_name FROM decided
  UNION ALL
  SELECT loser AS team, 0 AS won, date, match_url, tournament_name, match_name FROM decided
), w AS (
  SELECT team, match_name, tournament_name, date,
    count(*) OVER form AS n, sum(won) OVER form AS wins
  FROM sides
  WINDOW form AS (PARTITION BY team ORDER BY date, match_url, tournament_name, match_name
                  ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)
SELECT team, match_name, tournament_name, date, CAST(n AS INTEGER) AS n, CAST(wins AS BIGINT) AS wins,
  CAST(100 AS DOUBLE) * wins / n AS win_rate
FROM w
"""

# Per player: lines, distinct champions, most played champion (ties: smallest name) and its share.
CHAMPION_POOL_SQL = f"""
WITH lines AS ({PLAYER_GAME_STATE_SQL}), per AS (
  SELECT player_name, champion, count(*) AS lines FROM lines GROUP BY player_name, champion
)
SELECT player_name, sum(lines) AS games, count(*) AS champions,
  arg_min(champion, {{'l': -lines, 'c': champion}}) AS top_champion, max(lines) AS top_lines,
  CAST(100 AS DOUBLE) * max(lines) / sum(lines) AS top_share
FROM per GROUP BY player_name
"""

# Per region and season over the tournament state, with change from the previous season present.
TOURNAMENT_TRENDS_SQL = f"""
WITH t AS ({TOURNAMENT_STATE_SQL}), per AS (
  SELECT region, season, count(*) AS tournaments, CAST(sum(number_of_games) AS BIGINT) AS games,
    sum(CASE WHEN game_duration IS NOT NULL AND number_of_games IS NOT NULL AND number_of_games > 0
             THEN (floor(game_duration / 100) * 60 + game_duration % 100) * number_of_games END) AS w,
    sum(CASE WHEN game_duration IS NOT NULL AND number_of_games IS NOT NULL AND number_of_games > 0
             THEN number_of_games END) AS n
  FROM t GROUP BY region, season
), avg AS (
  SELECT *, CAST(w AS DOUBLE) / n AS avg_duration_seconds FROM per
)
SELECT region, season, tournaments, games, avg_duration_seconds,
  games - lag(games) OVER w AS games_change,
  avg_duration_seconds - lag(avg_duration_seconds) OVER w AS duration_change
FROM avg
WINDOW w AS (PARTITION BY region ORDER BY TRY_CAST(regexp_extract(season, '([0-9]+)', 1) AS INTEGER), season)
"""

# Each player's KDA over the current line and the four before it, in series order.
ROLLING_FORM_SQL = f"""
WITH lines AS ({PLAYER_GAME_STATE_SQL}), series AS ({GAME_SERIES_SQL}), l AS (
  SELECT lines.*, series.s.date AS match_date, series.s.match_url AS match_url
  FROM lines JOIN series ON lines.game_url = series.game_url
)
SELECT player_name, game_url, champion, CAST(count(*) OVER w AS INTEGER) AS n,
  CAST(sum(kills) OVER w + sum(assists) OVER w AS DOUBLE) / greatest(sum(deaths) OVER w, 1) AS rolling_kda
FROM l
WINDOW w AS (PARTITION BY player_name ORDER BY match_date, match_url, game_number, game_url, champion
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

# Per champion: lines and K/D/A totals of the first arrival of each (game, player, champion).
FIRST_ARRIVAL_TOTALS_SQL = """
WITH ok AS (
  SELECT * FROM player_game_rows
  WHERE game_url IS NOT NULL AND player_name IS NOT NULL AND champion IS NOT NULL
    AND kills IS NOT NULL AND deaths IS NOT NULL AND assists IS NOT NULL
), f AS (
  SELECT champion, arg_min({'k': kills, 'd': deaths, 'a': assists}, {'l': landed_at, 'r': row_id}) AS x
  FROM ok GROUP BY game_url, player_name, champion
)
SELECT champion, count(*) AS lines, CAST(sum(x.k) AS BIGINT) AS kills, CAST(sum(x.d) AS BIGINT) AS deaths,
  CAST(sum(x.a) AS BIGINT) AS assists
FROM f GROUP BY champion
"""
