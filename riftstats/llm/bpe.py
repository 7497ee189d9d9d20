"""Encoding and decoding with a word-end BPE vocabulary, in batched NumPy merge rounds.

The distinct new words of a batch lie side by side in one flat array of
symbols.  In each round, binary search over the sorted keys of the merge
table finds the rank of every neighbouring pair, and each word merges its
lowest-ranked pair, until no word has a pair left.  Words that were merged
before are kept in a cache of bounded size.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riftstats.llm.arrow_text import byte_bounded

BATCH_BYTES = 1 << 21
CACHED_WORDS = 400_000
_NO_RANK = np.iinfo(np.int64).max


def _byte_characters() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class WordBpe:
    """A vocabulary whose texts are lower-cased and whose white space is dropped.

    ``model`` is the JSON text of a ``tokenizers`` file with NFC, white-space
    and lower-case normalizers, one split pattern, byte-level symbols and an
    end-of-word suffix.
    """

    def __init__(self, model: str):
        import regex

        config = json.loads(model)
        bpe, kinds = config["model"], [n["type"] for n in (config["normalizer"] or {}).get("normalizers", [])]
        split = config["pre_tokenizer"].get("pretokenizers", [{}])[0]
        if kinds != ["NFC", "Replace", "Lowercase"] or split.get("type") != "Split" or not bpe["end_of_word_suffix"]:
            raise ValueError("a lower-casing vocabulary with word ends is needed")
        vocabulary, suffix = bpe["vocab"], bpe["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.tokens = {i: t for t, i in [*vocabulary.items(), *special.items()]}
        self._words = regex.compile(split["pattern"]["Regex"])
        self._special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        characters = _byte_characters()
        self._inner = np.array([vocabulary[c] for c in characters], dtype=np.int64)
        self._last = np.array([vocabulary[c + suffix] for c in characters], dtype=np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in bpe["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], dtype=np.int64)
        self._ranks = np.argsort(keys, kind="stable")
        self._keys = keys[self._ranks]
        self._made = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        self._numbers = {i: str(i) for i in self.tokens}
        self._special_ids = {t: str(i) for t, i in special.items()}
        self._ids, self._text = dict(self._special_ids), {t: t for t in special}

    def split(self, text: str) -> list[str]:
        """The words of a text after normalising it; special strings stay whole."""
        parts = self._special.split(text) if self._special and "<" in text else [text]
        found: list[str] = []
        for part in parts:
            if part in self._special_ids:
                found.append(part)
            elif part:
                if not part.isascii():
                    # Letters are lower-cased one by one, so a final sigma is an ordinary one.
                    part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
                found += self._words.findall(part.lower())
        return found

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words in one array, and where each word ends in it."""
        encoded = [w.encode() for w in words]
        lengths = np.array([len(w) for w in encoded], dtype=np.int64)
        data = np.frombuffer(b"".join(encoded), dtype=np.uint8)
        symbols, word = self._inner[data], np.repeat(np.arange(len(words)), lengths)
        ends = np.cumsum(lengths)
        symbols[ends - 1] = self._last[data[ends - 1]]
        ranks = self._pair_ranks(symbols, word, np.arange(len(symbols)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(word))))
            finished = lowest == _NO_RANK
            done.append((word[finished], symbols[finished]))
            merged = (ranks == lowest) & ~finished
            # In a run such as "aaa" the pairs overlap: the first, third, fifth ... of them merge.
            position = np.arange(len(merged))
            run_start = np.maximum.accumulate(np.where(merged & ~np.concatenate([[False], merged[:-1]]), position, 0))
            merged &= (position - run_start) % 2 == 0
            symbols[merged] = self._made[ranks[merged]]
            keep = ~finished
            keep[1:] &= ~merged[:-1]
            symbols, word, ranks, merged = symbols[keep], word[keep], ranks[keep], merged[keep]
            changed = merged.copy()
            changed[:-1] |= merged[1:]
            changed = np.flatnonzero(changed)
            ranks[changed] = self._pair_ranks(symbols, word, changed)
        word = np.concatenate([w for w, _ in done])
        order = np.argsort(word, kind="stable")
        return np.concatenate([s for _, s in done])[order], np.cumsum(np.bincount(word, minlength=len(words)))

    def _pair_ranks(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The merge rank of the pairs that begin at the positions ``at``."""
        ranks = np.full(len(at), _NO_RANK)
        inner = np.flatnonzero(at < len(symbols) - 1)
        inner = inner[word[at[inner]] == word[at[inner] + 1]]
        pairs = symbols[at[inner]] << 32 | symbols[at[inner] + 1]
        found = np.minimum(np.searchsorted(self._keys, pairs), len(self._keys) - 1)
        known = self._keys[found] == pairs
        ranks[inner[known]] = self._ranks[found[known]]
        return ranks

    def _learn(self, words: list[str]) -> None:
        """Merge new words and keep their ids and tokens."""
        ids, ends = self.merge(words)
        ids = ids.tolist()
        numbers, tokens = [self._numbers[i] for i in ids], [self.tokens[i] for i in ids]
        start = 0
        for w, end in zip(words, ends.tolist(), strict=True):
            self._ids[w] = " ".join(numbers[start:end])
            self._text[w] = " ".join(tokens[start:end])
            start = end

    def encode(self, texts: Iterable[str]) -> list[tuple[str, str]]:
        """For each text its ids, as numbers joined by spaces, and its tokens, joined by spaces."""
        split = [self.split(t) for t in texts]
        if len(self._ids) > CACHED_WORDS:
            self._ids, self._text = dict(self._special_ids), {t: t for t in self._special_ids}
        if new := list(set().union(*split) - self._ids.keys()):
            self._learn(new)
        ids, text = self._ids.__getitem__, self._text.__getitem__
        return [(" ".join(map(ids, row)), " ".join(map(text, row))) for row in split]

    def decode(self, ids: str) -> str:
        """The text of ids joined by spaces: this vocabulary writes its tokens joined by spaces."""
        return " ".join([self.tokens[int(i)] for i in ids.split()])


def encode_texts(documents: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``ids`` (token ids joined by spaces), ``n_tokens`` and ``decoded`` of every row.

    ``decoded`` is the text that the ids stand for.  A null text counts as
    empty: no tokens and an empty decoded text.  Null or repeated keys are
    kept; other columns are not read.
    """
    model = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = WordBpe(model.value)
        for batch in byte_bounded(batches, "text", BATCH_BYTES):
            ids, decoded = zip(*codec.encode(t or "" for t in batch.column("text").to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(ids, pa.string()), pa.array([i.count(" ") + bool(i) for i in ids], pa.int64()), pa.array(decoded, pa.string())],
                names=[key, "ids", "n_tokens", "decoded"],
            )

    rows = documents.select(documents[key].alias("key"), documents[text].alias("text"))
    return rows.mapInArrow(encode, f"`{key}` {dict(documents.dtypes)[key]}, ids string, n_tokens long, decoded string")


def decode_texts(encoded: DataFrame, tokenizer_file: str, ids: str = "ids", name: str = "text") -> DataFrame:
    """``encoded`` with column ``name``: the text of its ids (null ids: null)."""
    model = encoded.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    @F.pandas_udf("string")
    def decode(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = WordBpe(model.value)
        for column in columns:
            yield column.map(codec.decode, na_action="ignore")

    return encoded.withColumn(name, decode(F.col(ids)))
