"""Remove runs of words that an earlier document holds too, by super-k-mer partitioning.

A window is ``WINDOW`` consecutive words of one document. Its minimiser is the run of
``GRAM`` words in it with the smallest hash, so equal windows have equal minimisers.
Consecutive windows with the same minimiser form one string, the super-k-mer, and
travel together: the minimiser names the bucket in which they are compared. Sorting
the windows of a bucket brings equal ones together and tells the first document of each.

Most strings never get that far. A minimiser seen once rules out all its windows, and
where all strings of a bucket are equal, as inside copies, each document but the first
repeats them. Only buckets with different strings get words, one copy of each string.
A bucket of more than ``LOT`` different strings is not sorted in one task; its windows
are grouped by Spark instead, with the same result. Strings are told apart by 128 bits
of hashes, windows by their words.

Null and empty texts, and those of fewer words than a window, lose nothing. A document
without an id counts as later than all others, and rows with equal ids as one document:
they take nothing from each other. Texts are read one after the other, so a task needs
memory for its longest text only, about 50 times its size. Extra columns are ignored.
An empty table gives an empty result.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import words as W
from tessera.llm.repeats import merged_spans, window_low
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

WINDOW = 13
GRAM = 4
LOT = 2048
PLACE_BITS = np.uint64(30)  # places of words within a slice of texts
LAST = (1 << 63) - 1        # stands for a missing document id


def super_kmers(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """For each super-k-mer of some texts: its text, first word in it, number of windows, minimiser and hash of its words."""
    starts, ends, first = W.word_bounds(data, offsets)
    if len(starts) < window:
        return (np.zeros(0, np.int64),) * 5
    gram = min(GRAM, window)
    # Words are hashed one by one, so that the kind of white space between them doesn't count.
    sums = W.code_sums(W.mix64(W.word_hashes(data, starts, ends, lower=False)))
    places = np.arange(len(starts) - gram + 1)
    grams = W.span_hashes(sums, places, places + gram)
    least = window_low((grams >> PLACE_BITS << PLACE_BITS) | places.astype(np.uint64), window - gram + 1)
    anchor = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    start = np.flatnonzero(text[:len(anchor)] == text[window - 1:])
    if not len(start):
        return (np.zeros(0, np.int64),) * 5
    new = np.flatnonzero(np.diff(anchor[start], prepend=-1) | np.diff(text[start], prepend=-1))
    windows = np.diff(np.append(new, len(start)))
    start = start[new]
    return (text[start], start - first[text[start]], windows, grams[anchor[start]].view(np.int64),
            W.span_hashes(sums, start, start + windows + window - 1).view(np.int64))


def find_strings(docs: DataFrame, window: int) -> DataFrame:
    """All super-k-mers of documents (row, doc_id, text): row, owner (the id, or LAST), at, windows, minimiser, string."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.row_slices(batch, "text", 1 << 20):
                text, *rest = super_kmers(*W.text_buffer(part.column("text")), window)
                at, windows, minimiser, string = rest
                yield pa.RecordBatch.from_arrays(
                    [part.column("row").take(pa.array(text)), part.column("owner").take(pa.array(text)), pa.array(at.astype(np.int32)),
                     pa.array(windows.astype(np.int32)), pa.array(minimiser), pa.array(string)],
                    ["row", "owner", "at", "windows", "minimiser", "string"])

    owner = F.coalesce("doc_id", F.lit(LAST)).alias("owner")
    return docs.select("row", owner, "text").mapInArrow(read, "row long, owner long, at int, windows int, minimiser long, string long")


def with_words(docs: DataFrame, strings: DataFrame, window: int) -> DataFrame:
    """The words of each string (minimiser, string, first, last, place): minimiser, string, first, last, words."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.row_slices(batch, "text"):
                out = []
                for text, wanted in zip(part.column("text").to_pylist(), part.column("wanted").to_pylist()):
                    words = text.encode().split()
                    out += [(w["minimiser"], w["string"], w["first"], w["last"], b" ".join(words[w["at"]:w["at"] + w["windows"] + window - 1]))
                            for w in wanted]
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                                 ["minimiser", "string", "first", "last", "words"])

    wanted = strings.groupBy("place.row").agg(
        F.collect_list(F.struct("minimiser", "string", "first", "last", "place.at", "place.windows")).alias("wanted"))
    # Rows that are copies of each other hold the same words; a string read twice does no harm.
    return docs.join(wanted, "row").mapInArrow(read, "minimiser long, string long, first long, last long, words binary")


def first_owners(strings: list[dict], window: int) -> list[list[int]]:
    """For each string of a bucket, the first document of each of its windows, by sorting all windows."""
    rows = []
    for k, string in enumerate(strings):
        words = string["words"].split(b" ")
        rows += [(words[i:i + window], string["first"], k, i) for i in range(len(words) - window + 1)]
    rows.sort()
    out = [[0] * (len(s["words"].split(b" ")) - window + 1) for s in strings]
    for _, equal in itertools.groupby(rows, key=lambda row: row[0]):
        equal = list(equal)
        for _, _, k, i in equal:
            out[k][i] = equal[0][1]
    return out


def sort_buckets(texts: DataFrame, window: int) -> DataFrame:
    """For strings with words that some document repeats: minimiser, string, firsts (first document of each window)."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for minimiser, strings in zip(batch.column("minimiser").to_pylist(), batch.column("strings")):
                strings = strings.as_py()
                out += [(minimiser, s["string"], firsts) for s, firsts in zip(strings, first_owners(strings, window)) if min(firsts) < s["last"]]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.int64(), pa.list_(pa.int64())))], ["minimiser", "string", "firsts"])

    return texts.groupBy("minimiser").agg(F.collect_list(F.struct("string", "first", "last", "words")).alias("strings")).mapInArrow(
        scan, "minimiser long, string long, firsts array<long>")


def group_windows(texts: DataFrame, window: int) -> DataFrame:
    """The same as sort_buckets() for buckets of any size: each window is a row."""
    words = F.split(F.col("words").cast("string"), " ")
    windows = texts.withColumn("words", words).select("minimiser", "string", "first", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.size("words") - window + 1), lambda i: F.array_join(F.slice("words", i, window), " "))).alias("i", "words"))
    firsts = windows.groupBy("words").agg(F.min("first").alias("earliest"))
    return windows.join(firsts, "words").groupBy("minimiser", "string").agg(
        F.array_sort(F.collect_set(F.struct("i", "earliest")))["earliest"].alias("firsts"))


def shared_spans(docs: DataFrame, window: int = WINDOW, lot: int = LOT) -> DataFrame:
    """Word spans of documents (row, doc_id, text) that a document with a smaller id holds too:
    row, spans (start * 2**32 + end), possibly overlapping.

    The documents are used with all their columns, so that Spark shuffles them once for all joins.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_root(spark)}/shared_phrases/{uuid.uuid4().hex}"
    found = find_strings(docs, window)
    found.groupBy("minimiser").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("minimiser").write.parquet(f"{folder}/minimisers")
    found.join(spark.read.parquet(f"{folder}/minimisers"), "minimiser").write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    strings = places.groupBy("minimiser", "string").agg(
        F.min("owner").alias("first"), F.max("owner").alias("last"), F.min(F.struct("row", "at", "windows")).alias("place"))
    strings.write.parquet(f"{folder}/strings")
    strings = spark.read.parquet(f"{folder}/strings")
    buckets = strings.groupBy("minimiser").agg(
        F.min("first").alias("b_first"), F.max("last").alias("b_last"), F.count(F.lit(1)).alias("kinds")).where("b_first < b_last")
    judged = strings.join(buckets, "minimiser")
    equal = judged.where("kinds = 1").select("minimiser", "string", F.array_repeat("first", F.col("place.windows")).alias("firsts"))
    few = sort_buckets(with_words(docs, judged.where(F.col("kinds").between(2, lot)), window), window)
    many = group_windows(with_words(docs, judged.where(F.col("kinds") > max(lot, 1)), window), window)
    repeated = places.join(equal.unionByName(few).unionByName(many), ["minimiser", "string"])
    spans = repeated.select("row", F.expr(
        "transform(filter(transform(firsts, (f, i) -> if(f < owner, i, null)), i -> i is not null),"
        f" i -> shiftleft(cast(at + i as bigint), 32) + at + i + {window})").alias("spans"))
    return spans.where(F.size("spans") > 0).groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def without_shared_phrases(docs: DataFrame, window: int = WINDOW, lot: int = LOT) -> DataFrame:
    """Documents (doc_id, text) without the words an earlier one shares: doc_id, n_words, removed (spans in order),
    remaining (words joined by one space)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.row_slices(batch, "text"):
                counts, removed, remaining = [], [], []
                for text, spans in zip(part.column("text"), part.column("spans")):
                    words = (text.as_py() or "").encode().split()
                    gone = merged_spans(spans.values.to_numpy(), len(words)).tolist() if spans.is_valid else []
                    counts.append(len(words))
                    for start, end in reversed(gone):
                        del words[start:end]
                    removed.append(gone)
                    remaining.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.list_(pa.list_(pa.int32()))),
                     pa.array(remaining, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "removed", "remaining"])

    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("row"))
    return texts.join(shared_spans(texts, window, lot), "row", "left").mapInArrow(
        cut, "doc_id long, n_words long, removed array<array<int>>, remaining string")


def shared_phrases(spark: SparkSession, root: str) -> DataFrame:
    """What removing the 13-word runs of earlier documents takes from each document and leaves of it."""
    cleaned = without_shared_phrases(read_table(spark, root, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return cleaned.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("remaining", 256).alias("kept_sha256"),
                          (F.size("removed") > 0).alias("has_repeats"))
