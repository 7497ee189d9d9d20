"""Series scores, best-of counts and game page URLs.

Three readers of the printed score (``team1 - team2``) disagree on bad input,
and each keeps its own rule:

* ``score_pair``: the two team scores; an empty or absent part is 0 and one
  unreadable part zeroes both.
* ``best_of_from_score``: ``2 * max(parts) - 1``; NULL without a ``-`` or when
  any part is unreadable.
* ``series_game_urls``: one URL per game, ``sum(parts)`` of them, or one when
  the score is unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riftstats.functions.numbers import INT_PATTERN, read_int
from riftstats.functions.text import trim_ws

DEFAULT_BASE_URL = "https://stats.site.invalid"


def _parts(score: Column) -> Column:
    """Score split on ``-`` with every part trimmed."""
    return F.transform(F.split(score, "-"), lambda p: trim_ws(p))


def _part_value(part: Column) -> Column:
    """One trimmed part: empty or absent is 0, else its integer reading (NULL if unreadable)."""
    return F.when(part.isNull() | (part == ""), F.lit(0)).otherwise(read_int(part))


def score_pair(score: Column) -> Column:
    """``struct(team1_score, team2_score)``; unreadable scores read as ``(0, 0)``."""
    parts = _parts(F.coalesce(score, F.lit("")))
    a = _part_value(F.try_element_at(parts, F.lit(1)))
    b = _part_value(F.try_element_at(parts, F.lit(2)))
    ok = a.isNotNull() & b.isNotNull()
    return F.struct(
        F.when(ok, a).otherwise(F.lit(0)).alias("team1_score"),
        F.when(ok, b).otherwise(F.lit(0)).alias("team2_score"),
    )


def best_of_from_score(score: Column) -> Column:
    """``2 * max(parts) - 1`` of a score with a ``-`` whose parts all read as integers."""
    parts = _parts(score)
    all_ints = F.forall(parts, lambda p: p.rlike(INT_PATTERN))
    ints = F.transform(parts, lambda p: p.try_cast("int"))
    readable = score.contains("-") & all_ints & F.forall(ints, lambda v: v.isNotNull())
    return F.when(readable, F.array_max(ints) * 2 - 1)


#: A score that adds up to more games than this is no score: their URLs would not fit in one row.
MOST_GAMES = 1_000_000


def series_game_count(score: Column) -> Column:
    """Games in a series: the sum of all score parts, or 1 if that cannot be read as a number of games."""
    parts = _parts(score)
    values = F.transform(parts, read_int)
    readable = score.isNotNull() & F.forall(values, lambda v: v.isNotNull())
    total = F.aggregate(values, F.lit(0).cast("long"), lambda acc, v: acc + v)
    return F.when(readable & (total <= MOST_GAMES), total).otherwise(F.lit(1))


def series_game_urls(match_url: Column, score: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    """Game page URLs of a series: consecutive ids from the id in its summary link."""
    base = F.regexp_extract(match_url, r"/game/stats/(\d+)/page-summary/", 1)
    first = F.when(base != "", base.try_cast("long"))
    n = series_game_count(score)
    ids = F.transform(F.sequence(F.lit(0).cast("long"), n - 1), lambda i: first + i)
    urls = F.transform(
        ids, lambda gid: F.format_string(base_url.rstrip("/") + "/game/stats/%d/page-game/", gid)
    )
    empty = F.array().cast("array<string>")
    return F.when(first.isNull() | (n <= 0), empty).otherwise(urls)


def flat_game_urls(value: Column) -> Column:
    """Flatten a landed ``game_urls`` VARIANT value into one list of URLs.

    A list of lists is concatenated in order, a flat list kept, a string that
    holds JSON is parsed and treated the same, any other string is one URL
    except the text ``None``, which counts as null.  Null elements and a
    null value give nothing; repeats stay and nothing is trimmed.
    """
    text = F.try_variant_get(value, "$", "string")
    is_string = F.schema_of_variant(value) == "STRING"
    parsed_text = F.try_parse_json(text)
    text_is_list = F.schema_of_variant(parsed_text).startswith("ARRAY")
    listed = F.when(is_string & text_is_list, parsed_text).when(~is_string, value)
    elems = F.try_variant_get(listed, "$", "array<variant>")
    empty = F.array().cast("array<string>")

    def element_urls(e: Column) -> Column:
        return (
            F.when(F.schema_of_variant(e).startswith("ARRAY"),
                   F.coalesce(F.try_variant_get(e, "$", "array<string>"), empty))
            .when(F.is_variant_null(e), empty)
            .otherwise(F.array(F.try_variant_get(e, "$", "string")))
        )

    from_list = F.flatten(F.transform(elems, element_urls))
    # JSON text may also hold one string, or null.
    one = F.when(F.schema_of_variant(parsed_text) == "STRING", F.try_variant_get(parsed_text, "$", "string")).otherwise(text)
    is_null = F.coalesce(F.is_variant_null(parsed_text), F.lit(False)) | (one == "None")
    single = F.when(is_string & ~F.coalesce(text_is_list, F.lit(False)) & ~is_null, F.array(one))
    urls = F.coalesce(from_list, single, empty)
    return F.filter(urls, lambda u: u.isNotNull())
