"""Token counts of whole texts.

Texts are encoded in Arrow functions that return lengths only.  Batches hold
about the same number of bytes, so one batch of long texts needs no more
memory than one of short texts.  Texts are split where the tokenizer always
starts a new word: before a space that follows a character other than white
space.  The lengths of the pieces add up to the text's, and pieces that come
again are encoded once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

from riftstats.llm.arrow_text import byte_bounded

BATCH_BYTES = 1 << 20
CACHED_PIECES = 400_000
_AFTER_SPACE = re.compile(r"\s |\0")
_BOUNDARY = re.compile(r"(?<=\S)(?= )")


def safe_pieces(text: str) -> list[str]:
    """``text`` in pieces that encode as the whole does."""
    if _AFTER_SPACE.search(text):
        return _BOUNDARY.split(text)
    return text.replace(" ", "\0 ").split("\0")  # the same, faster: every space is a boundary


def count_tokens(documents: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row.

    ``tokenizer_file`` is a byte-level BPE file of the ``tokenizers`` library
    that puts no space before a text.  Special strings inside a text are
    handled as the library does by default; no special tokens are added.
    A null text counts as empty: 0 bytes and 0 tokens.  Null or repeated keys
    are kept; other columns are not read.
    """
    model = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        lengths: dict[str, int] = {}
        for batch in byte_bounded(batches, "text", BATCH_BYTES):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            pieces = [safe_pieces(t) for t in texts]
            if len(lengths) > CACHED_PIECES:
                lengths.clear()
            new = list(set().union(*pieces) - lengths.keys())
            lengths.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
            totals = [sum(map(lengths.__getitem__, row)) for row in pieces]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(totals, pa.int64())],
                names=[key, "n_bytes", "n_tokens"],
            )

    rows = documents.select(documents[key].alias("key"), documents[text].alias("text"))
    return rows.mapInArrow(count, f"`{key}` {dict(documents.dtypes)[key]}, n_bytes long, n_tokens long")
