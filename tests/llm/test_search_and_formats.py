"""Lexical search, fill-in-the-middle texts and chat logs against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from riftstats.llm import chat_log, fill_middle, lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(documents, items, k):
    counted = [(key, Counter(terms(text))) for key, text in documents if key is not None]
    n_docs, length = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    asked = defaultdict(set)
    for item, text in items:
        asked[item] |= set(terms(text))
    found = set()
    for item, wanted in asked.items():
        scores = []
        for key, c in counted if item is not None else []:
            m = 10 + 90 * c.total() * n_docs // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if t in c)
            scores += [(-score, key)] if score > 0 else []
        found |= {(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_lexical_search_equals_plain_ranking(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = ["the", "The", "Ünï", "日本", "x1", "a", "b", "cat", "dog", "rare", "é"]
    # Made-up texts, with ties, repeated rows and keys, and one text longer than a batch.
    documents = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 30)))) for i in range(300)]
    documents += documents[:20] + [(400, None), (401, ""), (402, "-- \x7f"), (None, "cat rare"), (403, "cat," * 5000 + "rare"), (404, "z" * 9000)]
    items = [(1, "the CAT rare"), (2, "dog dog ünï"), (2, "x1"), (3, None), (4, "nowhere"), (None, "cat"), (5, "日本-é"), (6, "a b the cat"), (6, "a b the cat")]
    monkeypatch.setattr(lexical_search, "BATCH_BYTES", 4000)
    docs = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 as n", "2 as item", "'x' as id").repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "3 as term")
    want = plain_ranking(documents, items, 7)
    assert {tuple(r) for r in lexical_search.rank_documents(docs, asked, k=7).collect()} == want
    monkeypatch.setattr(lexical_search, "WAVE_POSTINGS", 5)
    monkeypatch.setattr(lexical_search, "CELLS", 50)
    assert {tuple(r) for r in lexical_search.rank_documents(docs, asked, k=7).collect()} == want


def test_lexical_search_of_empty_tables(spark):
    some, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    for documents, asked in ((none, items), (some, items.limit(0)), (some.where("false"), items.limit(0))):
        assert lexical_search.rank_documents(documents, asked).collect() == []


@pytest.mark.parametrize("fit_bytes", [1 << 20, 7])
def test_rank_index_finds_every_character(fit_bytes, monkeypatch):
    monkeypatch.setattr(fill_middle, "FIT_BYTES", fit_bytes)
    rng = random.Random(3)
    texts = ["", "a", "é", "x" * 5000, "🙂" * 900 + "a" * 3000 + "é🙂" * 700, "".join(rng.choices("aé日🙂", k=4000))]
    for text in texts:
        index = fill_middle.RankIndex(np.frombuffer(text.encode(), dtype=np.uint8))
        want = np.cumsum([0, *(len(c.encode()) for c in text)])
        assert (index.offsets(np.arange(len(text) + 1)) == want).all()


def plain_middle(key, text):
    text, digest = text or "", hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return key, len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return key, len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return key, len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_middle_texts_equal_plain_version_and_turn_back(spark):
    rng = random.Random(9)
    # Made-up texts: other scripts, marks and near marks, line breaks, repeated rows.
    rows = [(i, "".join(rng.choices("ab é日🙂\n<PSM>", k=rng.randint(0, 60)))) for i in range(400)]
    rows += [(None, "no key"), (1, None), (2, ""), (3, "has <S> in it"), (4, "é" * 300_000), *rows[:5]]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n", "2 as form", "3 as key", "4 as prefix")
    made = fill_middle.fill_in_middle(documents)
    assert Counter(tuple(r) for r in made.collect()) == Counter(plain_middle(*r) for r in rows)
    back = made.select("doc_id", fill_middle.restore_text(made.output, made.form))
    assert Counter(tuple(r) for r in back.collect()) == Counter((key, text or "") for key, text in rows)
    assert fill_middle.fill_in_middle(documents.limit(0)).collect() == []


def test_chat_log_folds_events_in_order(spark):
    # Made-up chat events, out of order and partly delivered twice.
    events = [
        (1, "q", 1, "message", "user", "Helo"), (1, "q", 2, "edit", None, "Hello"), (1, "q", 2, "edit", None, "Hello"),
        (1, "a", 3, "message", "assistant", None), (1, "a", 5, "delta", None, "bad"), (1, "a", 6, "regenerate", None, None),
        (1, "a", 9, "delta", None, "there"), (1, "a", 7, "delta", None, "Hi "), (1, "a", 7, "delta", None, "Hi "),
        (2, "q", None, None, None, None), (None, "q", 1, "message", "user", "lost"),
    ]
    log = spark.createDataFrame(events, "conversation long, message string, seq long, kind string, role string, text string")
    log = log.selectExpr("*", "1 as log", "2 as started").repartition(4)
    chats = chat_log.render(chat_log.fold_events(log))
    got = {r[0]: [tuple(t) for t in r[1]] for r in chats.select("conversation", chat_log.read_turns(chats.formatted)).collect()}
    assert got == {1: [("user", "Hello"), ("assistant", "Hi there")], 2: [("", "")]}
    assert {tuple(r) for r in chats.select("conversation", chat_log.learned_text(chats.segments)).collect()} == {(1, "Hi there"), (2, "")}
    assert chat_log.render(chat_log.fold_events(log.limit(0))).collect() == []


def test_control_strings_are_escaped_and_come_back(spark):
    pieces = ["<", "\\", "s>", "/s>", "[", "INST]", "/INST]", "<|im_end|>", "<|im_sep|>", "|im_start|>", "<SYS>>", " "]
    rng = random.Random(1)
    texts = [("".join(rng.choices(pieces, k=12)),) for _ in range(3000)]
    df = spark.createDataFrame(texts, "text string")
    rows = df.select("text", chat_log.escape(df.text).alias("safe"), chat_log.unescape(chat_log.escape(df.text)).alias("back")).collect()
    control = re.compile(r"<\|im_(start|sep|end)\|>|</?s>|<</?SYS>>|\[/?INST\]")
    assert all(r.back == r.text and not control.search(r.safe) for r in rows)
