"""Token counts, encoding, repeated passages and near duplicates against plain versions."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from riftstats.llm import bpe, near_duplicates, passages, token_counts

SCHEMA = "doc_id long, text string"
# Made-up texts: odd white space, special strings, other scripts, long words.
ODD_TEXTS = [None, "", " ", "a  b \n c", " <|endoftext|> x<|startoftext|>y <|endof", "it's WE'LL", "ΟΔΟΣ İ ß é", "a\x1cb\x85c​d　e",
             "日本語 🙂🙂", "aaaaaaa aaaa", "x" * 5000, "!!!???", "same", "same", "w " * 3000]


def split(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd(spark):
    rows = [*enumerate(ODD_TEXTS), (None, "no key"), (3, "key again")]
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as key", "'x' as body", "2 as n_tokens", "3 as row")


def test_token_counts_equal_the_library(odd):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    want = Counter((r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False))) for r in odd.collect())
    assert Counter(tuple(r) for r in token_counts.count_tokens(odd, tokenizer_file("byte_bpe_50k.json")).collect()) == want


def test_encoding_equals_the_library(odd):
    file = tokenizer_file("word_bpe_49k.json")
    library, want = Tokenizer.from_file(file), Counter()
    for r in odd.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        want[r.doc_id, " ".join(map(str, ids)), len(ids), library.decode(ids, skip_special_tokens=False)] += 1
    encoded = bpe.encode_texts(odd, file)
    assert Counter(tuple(r) for r in encoded.collect()) == want
    assert bpe.decode_texts(encoded, file).where("text <> decoded").isEmpty()


def plain_removal(rows, window):
    first = {}
    for key, text in rows:
        w = split(text)
        for i in range(len(w) - window + 1 if key is not None else 0):
            first[tuple(w[i : i + window])] = min(key, first.get(tuple(w[i : i + window]), key))
    out = Counter()
    for key, text in rows:
        w = split(text)
        gone = {j for i in range(len(w) - window + 1 if key is not None else 0) if first[tuple(w[i : i + window])] < key for j in range(i, i + window)}
        out[key, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)] += 1
    return out


@pytest.mark.parametrize(("window", "hot_rows"), [(50, 10_000), (50, 3), (8, 5), (3, 10_000)])
def test_repeated_passages_equal_a_plain_search(spark, window, hot_rows):
    chance = random.Random(window)
    sources = [[chance.choice("abcdefgh") for _ in range(300)] for _ in range(4)]
    rows = [(None, " ".join(sources[0])), (7, None), (8, ""), (9, " \n")]
    for _ in range(120):
        words = ["x%d" % chance.randrange(40) for _ in range(chance.randrange(40))]
        for _ in range(chance.randrange(4)):
            start = chance.randrange(280)
            words += chance.choice(sources)[start : start + chance.choice([7, 8, 20, 49, 50, 51, 90])] + ["y\n"] * chance.randrange(2)
        rows.append((chance.randrange(90), " ".join(words + ["z", "q"] * chance.choice([0, 0, 40]) + ["r"] * chance.choice([0, 0, 99]))))
    left = passages.remove_repeats(spark.createDataFrame(rows, SCHEMA), window=window, hot_rows=hot_rows)
    assert Counter((r.doc_id, r.n_words, r.n_removed, " ".join(split(r.text))) for r in left.collect()) == plain_removal(rows, window)


def test_every_bit_of_a_window_hash_counts(spark, monkeypatch):
    class LowBits(passages.Windows):
        def __init__(self, column, window):
            super().__init__(column, window)
            self.hash = self.hash & 0xFFFFFF

    monkeypatch.setattr(passages, "Windows", LowBits)
    shared = " ".join(f"s{i}" for i in range(45))
    rows = [(i, f"{shared} " + " ".join(f"x{i}y{j}" for j in range(30))) for i in range(30)]
    assert passages.remove_repeats(spark.createDataFrame(rows, SCHEMA)).where("n_removed > 0").isEmpty()


def plain_groups(rows):
    sets = {}
    for key, text in rows:
        w = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return sorted((k, len(s), group[k], group[k] == k) for k, s in sets.items())


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LEADER_ROWS", 7)
    monkeypatch.setattr(near_duplicates, "CELL_ROWS", 5)
    chance = random.Random(3)
    bases = [[str(chance.randrange(3000)) for _ in range(n)] for n in (1, 4, 5, 12, 40, 90, 200, 400)]
    common = [str(chance.randrange(99)) for _ in range(60)]
    rows = [(2000, None), (2001, ""), (2002, " \n")]
    for i in range(400):
        words = common + [str(chance.randrange(9999)) for _ in range(chance.randrange(50))] if i % 3 == 0 else list(chance.choice(bases))
        for _ in range(chance.choice([0, 0, 1, 1, 2, 3, 4])):
            words[chance.randrange(len(words))] = chance.choice(["A", "b", str(chance.randrange(9999))])
        rows.append((i, " ".join(words)))
    assert sorted(tuple(r) for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()) == plain_groups(rows)


def test_short_texts_inside_longer_ones_are_linked(spark):
    chance, rows = random.Random(5), []
    for i in range(400):  # made-up words; every pair draws other hashes
        short = 45 + i % 4
        words = [str(chance.randrange(10**9)) for _ in range(short * 4 // 3 + 4)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[: short + 4]))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert found.where("component_id <> doc_id - doc_id % 2").isEmpty()


def test_common_passages_alone_cost_no_comparison(spark, monkeypatch):
    compared = []
    between = near_duplicates.links_between_groups
    monkeypatch.setattr(near_duplicates, "links_between_groups", lambda texts, lists: compared.append(lists.select("key").distinct().count()) or between(texts, lists))
    chance, common = random.Random(8), [f"c{i}" for i in range(100)]  # made-up words
    rows = [(i, " ".join(common + [str(chance.randrange(10**9)) for _ in range(60)])) for i in range(300)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert found.where("not kept").isEmpty() and sum(compared) == 0


def test_documents_that_meet_in_many_short_lists_are_compared_once(spark, monkeypatch):
    sent = []
    between = near_duplicates.links_between_groups
    monkeypatch.setattr(near_duplicates, "links_between_groups", lambda texts, lists: sent.append(lists.count()) or between(texts, lists))
    chance, rows = random.Random(9), []
    for i in range(400):  # made-up words; ten documents at a time share 100 of 125, too few to be linked
        common = [f"c{i // 10}x{j}" for j in range(100)]
        rows.append((i, " ".join(common + [str(chance.randrange(10**9)) for _ in range(25)])))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert found.where("not kept").isEmpty() and len(rows) <= sum(sent) <= 2 * len(rows)


def test_wanted_texts_equal_a_plain_join(spark):
    texts = spark.createDataFrame([(None, "no key"), (3, "key again"), *((i, f"text {i}") for i in range(-3000, 9000))], "key long, body string")
    for step in (1, 2, 4000):
        wanted = spark.range(-3000, 9000, step).selectExpr("id as key", "id * 2 as to")
        assert Counter(near_duplicates.with_texts(texts, wanted).collect()) == Counter(texts.join(wanted, "key").collect())


def test_a_key_with_several_texts_stays_open_if_one_of_them_may_be_linked(spark):
    rows = [(1, 1, "a b c d e f"), (1, 1, " ".join(f"x{i}" for i in range(90))), (2, 2, "a b c d e f"), (3, 3, "q r s t u")]
    texts = spark.createDataFrame(rows, "key long, component long, body string")
    lists = spark.createDataFrame([(7, 1, 1), (7, 2, 2), (7, 3, 3)], "value long, key long, component long")
    sizes = spark.createDataFrame([(1, 2), (1, 86), (2, 2), (3, 1)], "key long, n long")
    assert {r.key for r in near_duplicates.linkable(texts, lists, sizes).collect()} == {1, 2}


def test_odd_rows_have_defined_results(odd):
    rows = {(r.doc_id, r.n_shingles): r for r in near_duplicates.near_duplicates(odd).collect()}
    assert rows[None, 1].kept and rows[13, 1].component_id == 12 and not rows[13, 1].kept
    assert passages.remove_repeats(odd, window=2, whole=True).count() == odd.count()
