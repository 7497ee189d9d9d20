"""Chat training texts from an event log.

A chat service logs what happens, not what remains: messages stream in as
pieces, users edit theirs, answers are generated again.  The log is dealt out
by conversation, each message's events are put in order and folded into its
final text, and the final messages are rendered with a template that also says
which characters a model should learn.

Everything is built-in functions over one shuffle by conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Event kinds: ``message`` opens a message, ``delta`` adds to it, ``edit``
#: replaces its text, ``regenerate`` drops what was said so far.
RESTARTS = ("message", "edit", "regenerate")

TURN, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that chat models read as control marks, without their first character.
_CONTROL = {"<": r"\|im_start\|>|\|im_sep\|>|\|im_end\|>|/?s>|</?SYS>>", r"\[": r"/?INST\]"}


def escape(text: Column) -> Column:
    """``text`` with a backslash after the first character of every control string.

    One that already has backslashes there gets one more, so ``unescape`` is exact.
    """
    for first, rest in _CONTROL.items():
        text = F.regexp_replace(text, rf"({first})(\\*)(?={rest})", r"$1\\$2")
    return text


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    for first, rest in _CONTROL.items():
        text = F.regexp_replace(text, rf"({first})\\(\\*)(?={rest})", r"$1$2")
    return text


def fold_events(events: DataFrame) -> DataFrame:
    """``conversation``, ``started`` (sequence), ``role`` and ``text`` of every final message.

    ``events`` has ``conversation``, ``message``, ``seq``, ``kind``, ``role`` and
    ``text``; other columns are not read.  A message's text is that of its
    last event that is no ``delta`` and of all deltas after it, its role the
    latest one given.  Events delivered twice count once.  Null texts are
    empty, a null or unknown kind adds text, null sequences come first, and
    events without a conversation belong to none and are left out.
    """
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    dealt = events.where("conversation is not null").repartition("conversation")
    logs = dealt.groupBy("conversation", "message").agg(F.array_sort(F.collect_set(event)).alias("log"))
    restart = F.array_max(F.transform("log", lambda e, i: F.when(e["kind"].isin(*RESTARTS), i + 1)))
    left = F.slice("log", F.coalesce(restart, F.lit(1)), F.size("log"))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    return logs.select("conversation", "message", F.col("log")[0]["seq"].alias("started"),
                       F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
                       F.array_join(F.transform(left, lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame, learned: str = "assistant") -> DataFrame:
    """``conversation``, ``formatted`` and ``segments`` of every conversation, messages in order of their start.

    ``segments`` are the pieces of ``formatted`` in order, each with ``loss``:
    true for the texts of the role ``learned``, which a model is trained on.
    Control strings inside texts and roles are escaped.
    """
    turn = F.struct("started", "message", "role", "text")
    chats = messages.groupBy("conversation").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(TURN), escape(t["role"]), F.lit(BODY)), F.lit(False)),
        piece(escape(t["text"]), t["role"] == learned),
        piece(F.lit(END), F.lit(False)))))
    return chats.select("conversation", segments.alias("segments")).select(
        "conversation", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn of a rendered conversation, in order."""
    turns = F.split(F.replace(formatted, F.lit(END), F.lit("")), TURN.replace("|", r"\|"))
    parts = F.transform(F.slice(turns, 2, F.size(turns)), lambda t: F.split(t, BODY.replace("|", r"\|"), 2))
    return F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
