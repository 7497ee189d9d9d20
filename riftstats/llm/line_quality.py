"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad.  The field sees simple measures of the
line (letter case, symbols, word lengths, repeated words and lines), the same
measures of the lines before and after it, and how labels follow each other.
Forward-backward gives each line's probability of being bad; their mean,
weighted by line length, is turned into the document's score.

Only whole documents are labelled.  Training first gives every line its
document's label, then lets the lines of bad documents that look good change
sides, as long as one bad line remains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from riftstats.llm.arrow_text import byte_bounded, flat_bytes, rest_of, word_hashes, words
from riftstats.llm.sampling import bounded_sample

#: Documents in the training sample at most.
TRAINING_DOCUMENTS = 4000
#: Training takes longer documents as several chains of so many lines.
CHAIN_LINES = 64
BATCH_BYTES = 4 << 20
N_MEASURES = 8

_UPPER, _LETTER, _DIGIT, _SYMBOL = (np.zeros(256, dtype=np.int64) for _ in range(4))
_UPPER[65:91] = 1
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = 1
_DIGIT[48:58] = 1
_SYMBOL[33:127] = 1 - _LETTER[33:127] - _DIGIT[33:127]
_SYMBOL[[ord(c) for c in ".,;:'\"()-?"]] = 0


@dataclass(frozen=True)
class LineQualityModel:
    """Weights of a fitted field and of the step from bad lines to a document's score."""

    weights: np.ndarray
    change: np.ndarray
    slope: float
    offset: float
    prior: float


def line_measures(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of every line, its length in bytes, and the offsets of each row's lines.

    Lines without a character other than white space are left out.
    """
    data, offsets = flat_bytes(column)
    first_word, word_end, word_rows = words(data, offsets)
    if not len(first_word):
        return np.zeros((0, 3 * N_MEASURES)), np.zeros(0), np.zeros(len(offsets), dtype=np.int64)
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    line_of_word = breaks[first_word]
    new_line = np.concatenate([[True], line_of_word[1:] != line_of_word[:-1]])
    new_line[word_rows[:-1][word_rows[:-1] < len(first_word)]] = True
    begin = np.flatnonzero(new_line)
    end = np.append(begin[1:], len(first_word))
    left, right = first_word[begin], word_end[end - 1]
    line_rows = np.searchsorted(begin, word_rows)

    def total(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[data])])
        return sums[right] - sums[left]

    hashes, line_hash = word_hashes(data, first_word, word_end), word_hashes(data, left, right)
    same = np.concatenate([[0], np.cumsum(np.concatenate([[0], hashes[1:] == hashes[:-1]]))])
    again = np.zeros(len(begin))
    for back in (1, 2):
        again[back:] += line_hash[back:] == line_hash[:-back]
    count, length, letters = end - begin, (right - left).astype(float), total(_LETTER)
    own = np.stack([
        np.ones(len(begin)),
        total(_UPPER) / np.maximum(letters, 1),
        np.minimum(4 * total(_SYMBOL) / length, 2),
        total(_DIGIT) / length,
        np.minimum(length / count, 40) / 10,
        (same[end] - same[np.minimum(begin + 1, end)]) / count,
        np.minimum(again, 1),
        np.log1p(count) / 5,
    ], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    edges = line_rows[line_rows < len(begin)]
    before[edges] = 0
    after[edges[edges > 0] - 1] = 0
    return np.concatenate([own, before, after], axis=1), length, line_rows


def bad_line_odds(evidence: np.ndarray, change: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being bad, and the expected label changes.

    ``evidence`` is a line's log-odds of being bad, ``change[a, b]`` the log
    weight of label b after label a, ``rows`` the offsets of each document's
    lines.  All documents advance together, one line a step.
    """
    counts = np.diff(rows)
    order = np.argsort(-counts, kind="stable")
    start, counts = rows[:-1][order], counts[order]
    local = np.stack([np.zeros_like(evidence), evidence], axis=1)
    local = np.exp(local - local.max(axis=1, keepdims=True))
    step, n = np.exp(change), len(evidence)
    ahead, behind, pairs = np.ones((n, 2)), np.ones((n, 2)), np.zeros((2, 2))
    longest = counts[0] if len(counts) else 0
    active = np.searchsorted(-counts, -np.arange(longest + 1), side="left")  # documents with more than t lines
    for t in range(longest):
        at = start[: active[t]] + t
        value = local[at] * (ahead[at - 1] @ step if t else 1.0)
        ahead[at] = value / value.sum(axis=1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        at = start[: active[t + 1]] + t
        onward = local[at + 1] * behind[at + 1]
        value = onward @ step.T
        behind[at] = value / value.sum(axis=1, keepdims=True)
        both = ahead[at][:, :, None] * step * onward[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    marginal = ahead * behind
    return marginal[:, 1] / marginal.sum(axis=1), pairs


def _fit_field(measures: np.ndarray, bad: np.ndarray, rows: np.ndarray, steps: int = 120) -> tuple[np.ndarray, np.ndarray]:
    """Weights that make the given line labels likely, by gradient steps of adapted size."""
    inner = np.ones(len(bad), dtype=bool)
    inner[rows[:-1][rows[:-1] < len(bad)]] = False
    after = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (bad[after - 1].astype(int), bad[after].astype(int)), 1)
    values = np.zeros(measures.shape[1] + 4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for k in range(1, steps + 1):
        weights, change = values[:-4], values[-4:].reshape(2, 2)
        marginal, pairs = bad_line_odds(measures @ weights, change, rows)
        gradient = np.concatenate([measures.T @ (marginal - bad), (pairs - seen).ravel()]) / len(bad) + 1e-5 * values
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values = values - 0.2 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return values[:-4], values[-4:].reshape(2, 2)


def _weighted_means(values: np.ndarray, weights: np.ndarray, rows: np.ndarray, empty: float) -> np.ndarray:
    top, bottom = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values * weights, weights))
    total = bottom[rows[1:]] - bottom[rows[:-1]]
    return np.where(total > 0, (top[rows[1:]] - top[rows[:-1]]) / np.maximum(total, 1), empty)


def fit_line_quality(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                     label: str = "quality", max_documents: int = TRAINING_DOCUMENTS) -> LineQualityModel:
    """Fit the model on at most ``max_documents`` labelled documents, chosen by a hash of their key.

    ``labels`` holds ``key`` and ``label`` (1 good, 0 bad); rows with a null
    in either are not used.  Without labels of both kinds the model gives every
    document the share of good labels, or 0.5 without any.
    """
    known = labels.select(labels[key].alias("key"), labels[label].cast("int").alias("label")).dropna()
    chosen = bounded_sample(known.groupBy("key").agg(F.max("label").alias("label")), "key", max_documents)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_bounded(batches, "text", BATCH_BYTES):
            measures, lengths, rows = line_measures(batch.column("text"))
            cuts = [slice(a, b) for a, b in zip(rows[:-1], rows[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").cast(pa.string()), batch.column("label"),
                 pa.array([np.column_stack([measures[c], lengths[c]]).astype(np.float32).tobytes() for c in cuts], pa.binary())],
                names=["key", "label", "lines"],
            )

    # The sample has at most max_documents rows, so it can be sent to every task.
    rows = documents.select(documents[key].alias("key"), documents[text].alias("text")).join(F.broadcast(chosen), "key")
    sample = rows.select("key", "label", "text").mapInArrow(measure, "key string, label int, lines binary").collect()
    sample = sorted(sample, key=lambda r: (r.key, r.lines))
    good = np.array([r.label == 1 for r in sample], dtype=bool)
    prior = float(good.mean()) if len(good) else 0.5
    lines = [np.frombuffer(r.lines, dtype=np.float32).astype(float).reshape(-1, 3 * N_MEASURES + 1) for r in sample]
    starts = np.concatenate([[0], np.cumsum([len(x) for x in lines])]).astype(np.int64)
    flat = np.concatenate(lines) if lines else np.zeros((0, 3 * N_MEASURES + 1))
    if not len(flat) or good.all() or not good.any():
        return LineQualityModel(np.zeros(3 * N_MEASURES), np.zeros((2, 2)), 0.0, _log_odds(prior), prior)
    measures, lengths = flat[:, :-1], flat[:, -1]
    document = np.repeat(np.arange(len(good)), np.diff(starts))
    chains = np.concatenate([*(np.arange(a, b, CHAIN_LINES) for a, b in zip(starts[:-1], starts[1:], strict=True)), starts[-1:]])
    of_bad = ~good[document]
    bad = of_bad.astype(float)
    for _ in range(2):
        weights, change = _fit_field(measures, bad, chains)
        alone = measures @ weights
        worst = np.full(len(good), -np.inf)
        np.maximum.at(worst, document, alone)
        bad = (of_bad & ((alone > -3) | (alone == worst[document]))).astype(float)
    weights, change = _fit_field(measures, bad, chains)
    share = _weighted_means(bad_line_odds(measures @ weights, change, chains)[0], lengths, starts, np.nan)
    known = ~np.isnan(share)
    slope, offset = _fit_line(share[known], good[known].astype(float))
    return LineQualityModel(weights, change, slope, offset, prior)


def _log_odds(p: float) -> float:
    p = min(max(p, 1e-6), 1 - 1e-6)
    return float(np.log(p / (1 - p)))


def _fit_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression of ``y`` on one value, by Newton steps with a small penalty."""
    design, beta = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + np.diag([0.1, 1e-3])
        beta = beta + np.linalg.solve(hessian, design.T @ (y - p) - np.array([0.1, 1e-3]) * beta)
    return float(beta[0]), float(beta[1])


def score_quality(documents: DataFrame, model: LineQualityModel, key: str = "doc_id", text: str = "text", whole: bool = False) -> DataFrame:
    """``key``, ``score`` (0 to 1, higher is better), ``n_lines`` and ``bad_lines`` (their expected number).

    Whole texts are scored.  A null text, or one of white space only, has no
    lines and gets the share of good documents in the training sample.  Null
    or repeated keys are kept.  With ``whole`` the result also has ``body``,
    the text, and ``row``, all other columns; otherwise they are not read.
    """
    rows = documents.select(documents[key].alias("key"), documents[text].alias("body"), *[rest_of(documents, text)] * whole)
    scored = [("score", "double"), ("n_lines", "long"), ("bad_lines", "double")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_bounded(batches, "body", BATCH_BYTES):
            measures, lengths, lines = line_measures(batch.column("body"))
            bad, _ = bad_line_odds(measures @ model.weights, model.change, lines)
            share = _weighted_means(bad, lengths, lines, np.nan)
            value = np.where(np.isnan(share), model.prior, 1 / (1 + np.exp(-model.slope * share - model.offset)))
            sums = np.concatenate([[0.0], np.cumsum(bad)])
            given = [batch.column(c) for c in (["key", "body", "row"] if whole else ["key"])]
            yield pa.RecordBatch.from_arrays(
                [*given, pa.array(value), pa.array(np.diff(lines), pa.int64()), pa.array(sums[lines[1:]] - sums[lines[:-1]])],
                names=out.fieldNames())

    out = rows.schema if whole else rows.select("key").schema
    out = StructType([StructField(key, out["key"].dataType), *out.fields[1:]])
    for name, kind in scored:
        out = out.add(name, kind)
    return rows.mapInArrow(score, out)


def in_fold(key: Column, folds: int = 5) -> Column:
    """True for the rows that are held out from training: one key in ``folds``, by checksum."""
    return F.crc32(key.cast("string")) % folds == 0
