"""Judge documents by their text and by where they come from, with hierarchical empirical Bayes.

A logistic classifier gives each document its evidence: how far its words and its
surface (case, symbols, repeated lines) move the odds of being clean from the
average. It learns from labelled documents, of which at most ``sample`` are used.

Where a document stands is evidence too. The mean of all documents of a site, and of
each section within it, are posteriors under a beta prior: a section with few
documents is drawn toward its site, and a site with few toward the global rate. A
document's prior odds are those of its section; its own text then decides.

Texts are read twice and never shuffled; in between only counts per section are.
Null and empty texts have no evidence and follow their section. Null sites and
sections form groups of their own. Without labels every document is kept. Repeated
rows are judged once each. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import words as W
from tessera.operators.combine import join_group_table
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

SAMPLE = 20_000
WORD_SLOTS = 1 << 20
TELLING = 6.0  # a word gets a weight if its share of clean documents is so many deviations off the average
STEMS = (4, 5)  # a word's first bytes are features too: they stand for its inflected forms
SURFACE = 10  # measures of a text's surface, see surface()
CUTS = 8      # each measure is coded as one of so many ranges
SLICE = 1 << 20  # bytes of text whose features are made at once; they take about 100 times as much memory


def surface(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, first_word: np.ndarray,
            hashes: np.ndarray) -> np.ndarray:
    """Shares of each text: capitals, digits, symbols, bars, exclamation marks, line ends, non-ASCII bytes, words
    equal to the one before; then word length and size."""
    upper = (data >= 65) & (data <= 90)
    letter = upper | ((data >= 97) & (data <= 122)) | (data >= 128)
    digit = (data >= 48) & (data <= 57)
    plain = letter | digit | W.WHITE_SPACE[data] | np.isin(data, np.frombuffer(b".,;:'\"-()", np.uint8))

    def share(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)

    counts = np.diff(first_word)
    doc = np.repeat(np.arange(len(counts)), counts)
    length = np.bincount(doc, ends - starts, minlength=len(counts))
    again = np.bincount(doc[1:][(hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])], minlength=len(counts))
    return np.column_stack([
        share(upper), share(digit), share(~plain), share(data == 124), share(data == 33), share(data == 10), share(data >= 128),
        again / np.maximum(counts, 1), length / np.maximum(counts, 1) / 20, np.log1p(counts) / 12])


def features(batch: pa.RecordBatch, weighted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of each text, one after the other, and where each text's begin (n+1 values).

    With ``weighted``, words in slots without a weight are left out.
    """
    data, offsets = W.text_buffer(batch.column("text"))
    starts, ends, first = W.word_bounds(data, offsets, _NOT_WORD)
    sums = W.running_sums(data, lower=True)
    hashes = W.span_hashes(sums, starts, ends)
    measures = surface(data, offsets, starts, ends, first, hashes)
    coded = np.searchsorted(_RANGES, measures) + np.arange(SURFACE) * (CUTS + 1) + WORD_SLOTS
    counts = np.diff(first)
    doc = np.repeat(np.arange(len(counts)), counts)
    stems = [W.span_hashes(sums, starts, np.minimum(starts + n, ends)) + np.uint64(n) for n in STEMS]
    slots = [(h & np.uint64(WORD_SLOTS - 1)).astype(np.int64) for h in (hashes, *stems)]
    told = [slice(None) if weighted is None else weighted[slot] for slot in slots]
    pairs = np.unique(np.concatenate([doc[t] * WORD_SLOTS + slot[t] for slot, t in zip(slots, told)]))
    doc = np.concatenate([pairs // WORD_SLOTS, np.repeat(np.arange(len(counts)), SURFACE)])
    slot = np.concatenate([pairs % WORD_SLOTS, coded.ravel()])
    order = np.argsort(doc, kind="stable")
    return slot[order].astype(np.int32), np.searchsorted(doc[order], np.arange(len(counts) + 1))


_NOT_WORD = np.array([not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128) for b in range(256)])
_RANGES = np.array([0.0, 0.005, 0.02, 0.05, 0.12, 0.3, 0.55, 0.8])


def fit_logistic(slots: np.ndarray, first: np.ndarray, clean: np.ndarray, passes: int = 150, penalty: float = 1e-5) -> np.ndarray:
    """Weights per slot (the last is the constant) of a logistic model, by full-batch Adam steps.

    Only telling words take part, so that the many others of a long text don't add up to noise.
    """
    n, size, rate = len(clean), WORD_SLOTS + SURFACE * (CUTS + 1) + 1, clean.mean()
    # Many features are read in blocks, so that none of the steps holds more than one copy of them.
    blocks = [(a, min(a + 500, n)) for a in range(0, n, 500)]
    seen, seen_clean = np.zeros(size), np.zeros(size)
    for a, b in blocks:
        part = slots[first[a]:first[b]]
        seen += np.bincount(part, minlength=size)
        seen_clean += np.bincount(part, np.repeat(clean[a:b], np.diff(first[a:b + 1])), minlength=size)
    deviation = np.sqrt(np.maximum(seen, 1) * rate * (1 - rate) * np.maximum(1 - seen / n, 1e-9))
    telling = np.abs(seen_clean - seen * rate) > TELLING * deviation
    telling[WORD_SLOTS:] = True
    # Telling features are numbered anew, so that what the steps work on is small.
    number, parts = (np.cumsum(telling) - 1).astype(np.int32), []
    for a, b in blocks:
        part = slots[first[a]:first[b]]
        kept = telling[part]
        parts.append((a, b, number[part[kept]], np.repeat(np.arange(b - a, dtype=np.int32), np.diff(first[a:b + 1]))[kept]))
    weights, mean, square = np.zeros((3, number[-1] + 1))
    for step in range(1, passes + 1):
        odds = np.concatenate([np.bincount(doc, weights[part], minlength=b - a) for a, b, part, doc in parts]) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - clean
        slope = sum(np.bincount(part, error[a:b][doc], minlength=len(weights)) for a, b, part, doc in parts) / n + penalty * weights
        slope[-1] = error.mean()
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    out = np.zeros(size)
    out[telling] = weights
    return out


class QualityModel:
    """Weights of the text classifier and the share of clean documents it was trained on."""

    def __init__(self, weights: np.ndarray, base: float):
        self.weights, self.weighted, self.base = weights.astype(np.float32), weights != 0, base

    def evidence(self, batch: pa.RecordBatch) -> np.ndarray:
        """Log odds of each text being clean, less the log odds of the training documents."""
        slots, first = features(batch, self.weighted)
        total = np.concatenate([[0.0], np.cumsum(self.weights[slots], dtype=np.float64)])
        odds = total[first[1:]] - total[first[:-1]] + float(self.weights[-1]) - np.log(self.base / (1 - self.base))
        data, offsets = W.text_buffer(batch.column("text"))
        return np.where(np.diff(offsets) > 0, np.clip(odds, -30, 30), 0.0)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """Fit on at most ``sample`` labelled documents (doc_id, clean), chosen by a hash of their id.

    Null without at least one document of each class.
    """
    chosen = labels.where("doc_id is not null and clean is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.row_slices(batch, "text", SLICE):
                slots, first = features(part)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("clean"),
                     pa.array([slots[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())], ["doc_id", "clean", "slots"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(
        read, "doc_id long, clean boolean, slots binary").toArrow().sort_by("doc_id")
    clean = np.array(rows["clean"].to_pylist(), float)
    if not 0 < clean.sum() < len(clean):
        return None
    slots, first = W.text_buffer(rows["slots"].cast(pa.large_binary()).combine_chunks())
    del rows
    return QualityModel(fit_logistic(slots.view(np.int32), first // 4, clean), float(clean.mean()))


def with_evidence(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents with their text's ``evidence``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.row_slices(batch, "text", SLICE):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.evidence(part))], [*part.schema.names, "evidence"])

    kinds = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes)
    return docs.mapInArrow(read, f"{kinds}, evidence double")


def site_rates(judged: DataFrame, levels: tuple[str, ...], base: float, strength: float = 20.0) -> DataFrame:
    """Posterior share of clean documents of every section: the columns ``levels`` and ``rate``.

    Each level's mean counts against ``strength`` documents at the rate of the level above.
    """
    chance = 1 / (1 + F.exp(-F.col("evidence") - F.lit(float(np.log(base / (1 - base))))))
    checkpoint_root(judged.sparkSession)
    # Stored, so that the texts behind these few rows are judged only once.
    sums = judged.groupBy(*levels).agg(F.sum(chance).alias("s"), F.count(F.lit(1)).alias("n")).checkpoint()
    top = sums.agg(((F.sum("s") + base) / (F.sum("n") + 1)).alias("rate")).first()["rate"]
    rates = sums.withColumn("rate", F.lit(base if top is None else top))
    for depth in range(1, len(levels) + 1):
        above = rates
        within = sums.groupBy(*levels[:depth]).agg(F.sum("s").alias("ls"), F.sum("n").alias("ln"))
        rates = join_group_table(above, within, list(levels[:depth])).withColumn(
            "rate", (F.col("ls") + F.col("rate") * strength) / (F.col("ln") + strength)).drop("ls", "ln")
    return rates.select(*levels, "rate")


def judge_documents(docs: DataFrame, labels: DataFrame, levels: tuple[str, ...] = ("source", "lang"),
                    threshold: float = 0.5, sample: int = SAMPLE) -> DataFrame:
    """The documents with ``evidence``, ``site_rate``, ``score`` (probability of being clean) and ``kept``."""
    model = train(docs, labels, sample)
    if model is None:
        return docs.withColumns({"evidence": F.lit(0.0), "site_rate": F.lit(1.0), "score": F.lit(1.0), "kept": F.lit(True)})
    rates = site_rates(with_evidence(docs.select("text", *levels), model), levels, model.base)
    placed = join_group_table(with_evidence(docs, model), rates.withColumnRenamed("rate", "site_rate"), list(levels))
    score = 1 / (1 + F.exp(-F.col("evidence") - F.log(F.col("site_rate") / (1 - F.col("site_rate")))))
    return placed.withColumn("score", score).withColumn("kept", F.col("score") >= threshold)


def clean_labels(labels: DataFrame) -> DataFrame:
    """One row per labelled document: ``clean`` is good quality and not toxic; a null mark doesn't count against it."""
    good = (F.coalesce("quality", F.lit(1)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return labels.where("quality is not null or toxic is not null").groupBy("doc_id").agg(F.min(good).alias("clean"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being clean, and whether it is kept."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source", "lang")
    return judge_documents(docs, clean_labels(read_table(spark, root, "labels"))).drop("text")
