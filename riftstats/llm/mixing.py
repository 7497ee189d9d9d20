"""Mixing domains to target weights with soft memberships.

A classifier trained on the labelled documents gives every document a
probability for each domain.  Projected-gradient least squares then finds
nonnegative document rates whose expected tokens of each domain match the
targets.  The rates are never stored between steps: they follow from a
document's memberships and the short history of domain errors, so each step
is one pass over a small table.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riftstats.llm.arrow_text import byte_bounded, flat_bytes, word_hashes, words
from riftstats.sources.store import cut_lineage

BATCH_BYTES = 2 << 20
BUCKETS = 4096
#: Words whose evidence counts fully; longer texts give no more certainty.
EVIDENCE_WORDS = 30
#: How far a document's own label is believed.
LABEL_TRUST = 0.9
#: Weight of staying near a rate of 1.
PULL = 1e-3
#: Fitting ends when every domain is this near its target, or when two full steps in a row move less than ``STILL`` of all tokens.
TOLERANCE, STILL = 1e-3, 1e-4


def target_weights(shares: Mapping[str, float], power: float = 0.7) -> dict[str, float]:
    """Weights that bring domains closer together: shares raised to ``power``, summing to 1."""
    raised = {k: v**power for k, v in shares.items() if v > 0}
    return {k: v / sum(raised.values()) for k, v in raised.items()}


def _bucketed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat_bytes(column)
    first, end, rows = words(data, offsets)
    return (word_hashes(data, first, end, lower=True) % np.uint64(BUCKETS)).astype(np.int64), rows


def train_classifier(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """The domains in ``label`` and the log probability of each word bucket in them, from all labelled rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in byte_bounded(batches, "body", BATCH_BYTES):
            bucket, rows = _bucketed(batch.column("body"))
            for i, label in enumerate(batch.column("label").to_pylist()):
                if label not in totals:
                    totals[label] = np.zeros(BUCKETS, np.int64)
                np.add.at(totals[label], bucket[rows[i] : rows[i + 1]], 1)
        for label, n in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([label] * BUCKETS), pa.array(np.arange(BUCKETS)), pa.array(n)], names=["label", "bucket", "n"])

    counted = documents.where("label is not null").select("label", "body").mapInArrow(count, "label string, bucket long, n long")
    # BUCKETS rows for each domain.
    table = counted.groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas().pivot(index="label", columns="bucket", values="n")
    if table.empty:
        return [], np.zeros((0, BUCKETS))
    n = table.to_numpy(dtype=float) + 1
    return list(table.index), np.log(n / n.sum(axis=1, keepdims=True))


def memberships(documents: DataFrame, domains: list[str], words_given: np.ndarray) -> DataFrame:
    """``key``, ``tokens`` (words) and ``member`` (a probability for each domain) of every row."""
    place = {d: i for i, d in enumerate(domains)}

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = np.ascontiguousarray(words_given.T)
        for batch in byte_bounded(batches, "body", BATCH_BYTES):
            bucket, rows = _bucketed(batch.column("body"))
            counts = np.diff(rows)
            evidence = np.zeros((len(counts), len(domains)))
            if len(bucket):
                held = np.flatnonzero(counts)
                evidence[held] = np.add.reduceat(given[bucket], rows[held])
            evidence *= (np.minimum(counts, EVIDENCE_WORDS) / np.maximum(counts, 1))[:, None]
            member = np.exp(evidence - evidence.max(axis=1, keepdims=True))
            member /= member.sum(axis=1, keepdims=True)
            own = np.array([place.get(x, -1) for x in batch.column("label").to_pylist()])
            known = np.flatnonzero(own >= 0)
            member[known] *= 1 - LABEL_TRUST
            member[known, own[known]] += LABEL_TRUST
            lists = pa.ListArray.from_arrays(np.arange(len(counts) + 1, dtype=np.int32) * len(domains), member.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(counts), lists], names=["key", "tokens", "member"])

    return documents.mapInArrow(predict, f"key {dict(documents.dtypes)['key']}, tokens long, member array<double>")


@dataclass(frozen=True)
class Fit:
    """The steps taken so far: for each the error of every domain and the weight of the previous move."""

    errors: np.ndarray
    momentum: np.ndarray
    step: float

    def rates(self, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rate of each document after all steps, and where the next step looks."""
        rate = ahead = np.ones(len(member))
        for error, momentum in zip(self.errors, self.momentum, strict=True):
            moved = np.maximum(0, ahead - self.step * (member @ error + PULL * (ahead - 1)))
            rate, ahead = moved, moved + momentum * (moved - rate)
        return rate, ahead


def _members(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch.column("member").flatten()).reshape(batch.num_rows, -1)


def _among_wanted(member: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each document belongs to a ``wanted`` domain, and its memberships among these (else 0)."""
    own = wanted[member.argmax(axis=1)]
    inner = member[:, wanted] * own[:, None]
    return own, inner / np.where(own, inner.sum(axis=1), 1)[:, None]


def fit_rates(members: DataFrame, targets: np.ndarray, wanted: np.ndarray) -> Fit:
    """Fit rates to the target tokens of each ``wanted`` domain.

    Errors count relative to the target, or to the present tokens if these are
    more, so that a small target does not outweigh the others.
    """
    size = targets.sum()

    def totals(fit: Fit) -> tuple[np.ndarray, np.ndarray]:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((2, len(targets)))
            for batch in batches:
                if batch.num_rows:
                    member, tokens = _among_wanted(_members(batch), wanted)[1], np.asarray(batch.column("tokens"))
                    sums += np.stack([(r * tokens) @ member for r in fit.rates(member)])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(targets))), pa.array(sums[0]), pa.array(sums[1])], names=["domain", "now", "ahead"])

        rows = members.mapInArrow(add, "domain long, now double, ahead double").groupBy("domain").agg(F.sum("now"), F.sum("ahead")).orderBy("domain").collect()
        return np.array([r[1] for r in rows]), np.array([r[2] for r in rows])

    fit = Fit(np.zeros((0, len(targets))), np.zeros(0), 0.0)
    now, ahead = totals(fit)
    scale = np.maximum(now, targets)
    # No domain's curvature exceeds its present tokens over its scale.
    fit, before, pace, still = Fit(fit.errors, fit.momentum, 1 / (np.max(now / scale) + PULL)), now, 1.0, 0
    while True:
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        fit = Fit(np.vstack([fit.errors, (ahead - targets) / scale]), np.append(fit.momentum, (pace - 1) / faster), fit.step)
        now, ahead = totals(fit)
        # Targets out of reach are approached until nothing moves; one short step may only be a turn.
        still = still + 1 if np.abs(now - before).sum() <= STILL * size * fit.step else 0
        if still == 2 or np.all(np.abs(now - targets) <= TOLERANCE * targets):
            return fit
        # Momentum starts anew when the fit gets worse.
        worse = (((now - targets) ** 2 - (before - targets) ** 2) / scale).sum() > 0
        before, pace = now, 1.0 if worse else faster


def mix_domains(documents: DataFrame, weights: Mapping[str, float] | None = None, key: str = "doc_id", text: str = "text", domain: str = "source") -> DataFrame:
    """``key``, ``tokens``, ``rate``, ``copies``, ``likely_domain`` and ``membership`` of every row.

    ``rate`` is how often a document should be seen, ``copies`` a whole number
    whose mean over documents is the rate.  ``weights`` are the wanted shares
    of tokens (by default ``target_weights`` of the present ones).  Documents of
    domains without a weight get a rate of 0, and the others make up for them:
    the total stays as it is.  At least one domain must have a weight.
    Tokens are words.  Rows without a domain are placed by their text alone; a
    null text has no tokens.  Without any labelled row with words all rates
    are 1.  Null and repeated keys are kept; other columns are not read.
    """
    rows = documents.select(documents[key].alias("key"), documents[text].alias("body"), documents[domain].cast("string").alias("label"))
    domains, given = train_classifier(rows)
    if not domains:
        domains, given = ["unknown"], np.zeros((1, BUCKETS))
    members = cut_lineage(memberships(rows, domains, given))
    present = members.select("tokens", F.posexplode("member").alias("d", "p")).groupBy("d").agg(F.sum(F.col("tokens") * F.col("p")).alias("n")).orderBy("d").collect()
    total, wanted = sum(r.n for r in present), np.ones(len(domains), dtype=bool)
    if total:
        if weights:
            share = np.array([weights.get(d, 0.0) for d in domains])
            wanted = share > 0
            if not wanted.any():
                raise ValueError(f"none of the domains {domains} has a weight")
        else:
            usual = target_weights({domains[r.d]: r.n / total for r in present})
            share = np.array([max(usual.get(d, 0.0), 1e-6) for d in domains])
        fit = fit_rates(members, total * share[wanted] / share[wanted].sum(), wanted)
    else:
        fit = Fit(np.zeros((0, len(domains))), np.zeros(0), 0.0)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                member = _members(batch)
                best = member.argmax(axis=1)
                own, inner = _among_wanted(member, wanted)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), batch.column("tokens"), pa.array(np.where(own, fit.rates(inner)[0], 0.0)), pa.array([domains[i] for i in best]), pa.array(member.max(axis=1))],
                    names=["key", "tokens", "rate", "likely_domain", "membership"])

    rated = members.mapInArrow(rate, f"key {dict(rows.dtypes)['key']}, tokens long, rate double, likely_domain string, membership double")
    chance = F.pmod(F.xxhash64(F.col("key").cast("string")), F.lit(1 << 30)) / (1 << 30)
    return rated.select(F.col("key").alias(key), "tokens", "rate", F.floor(F.col("rate") + chance).cast("int").alias("copies"), "likely_domain", "membership")
