"""Remove every passage that stands elsewhere too, to the byte.

A passage is a string of ``length`` bytes. Comparing all of them would move the whole
corpus many times, so each passage is led by its anchor, the place in it where a hash
of 32 bytes is smallest. Equal passages have equal anchors. Passages with the same
anchor are taken 192 at a time: they share a core of length - 191 bytes, and a core that
occurs once rules them all out. Where a core recurs with the same surroundings every
time, as inside copies, all its passages are repeated.

For the other cores, the bytes around them decide. Within a core's group, the bytes
to the right are sorted into a suffix array, and a stack scan over its common prefixes
gives the tree of prefix intervals. In each interval, the bytes to the left are compared
among all its members: how far two of them agree says which passages around the core
they share. So every occurrence gets its full extent, not only neighbours in the array.

Equal surroundings are one row with a count, so exact copies in any number cost one
comparison. A core with very many different surroundings is not sorted in one task;
its passages are counted one by one instead, with the same result. Equal cores
and equal surroundings are told by 64-bit hashes.

Matches never cross documents. Null text is empty; repeated rows are copies of each
other. An empty table gives an empty result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import words as W
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

LENGTH = 400
GRAM = 32    # bytes hashed to choose an anchor
BLOCK = 192  # passages sharing a core
LOT = 2048   # different surroundings of one core sorted in one task


def window_low(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by running minima from both ends of blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1: width - 1 + n])


def cores(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and hash of the cores of all passages, each start once, and the hash of each core with its surroundings."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(len(data) - GRAM + 1)
    bits = np.uint64(max(20, int(len(data)).bit_length()))
    sums = W.running_sums(data)
    ranked = (W.span_hashes(sums, at, at + GRAM) >> bits << bits) | at.astype(np.uint64)
    anchor = (window_low(ranked, length - GRAM + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    start = np.arange(len(anchor))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = start + length <= offsets[text[:len(anchor)] + 1]
    start, anchor = start[whole], anchor[whole]
    first = np.unique(anchor - (anchor - start) // BLOCK * BLOCK)
    end = first + length - BLOCK + 1
    low = np.maximum(first - BLOCK + 1, offsets[text[first]])
    high = np.minimum(end + BLOCK - 1, offsets[text[first] + 1])
    kind = W.mix64(W.span_hashes(sums, low, high) + (first - low).astype(np.uint64))
    return first, W.span_hashes(sums, first, end).view(np.int64), kind.view(np.int64)


def find_cores(docs: DataFrame, length: int) -> DataFrame:
    """All cores of documents (row, text): row, at, core, kind (hash of the core with its surroundings)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.row_slices(batch, "text", 1 << 20):
                data, offsets = W.text_buffer(part.column("text"))
                start, core, kind = cores(data, offsets, length)
                row = np.searchsorted(offsets, start, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.column("row").to_numpy()[row]), pa.array((start - offsets[row]).astype(np.int32)),
                     pa.array(core), pa.array(kind)], ["row", "at", "core", "kind"])
    return docs.mapInArrow(read, "row long, at int, core long, kind long")


def with_surroundings(docs: DataFrame, kinds: DataFrame, length: int) -> DataFrame:
    """The bytes before and after one place of each kind (kind, core, place): kind, core, before, after.

    Copies of a row mostly follow each other and are read once. A kind read twice does no harm, as its passages
    are then repeated in any case.
    """
    size = length - BLOCK + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for part in W.row_slices(batch, "text"):
                out = []
                for row, text, found in zip(*(part.column(c).to_pylist() for c in ("row", "text", "found"))):
                    if row == last:
                        continue
                    last, raw = row, (text or "").encode()
                    out += [(f["kind"], f["core"], raw[max(0, f["at"] - BLOCK + 1):f["at"]],
                             raw[f["at"] + size:f["at"] + length]) for f in found]
                if not out:
                    continue
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                    ["kind", "core", "before", "after"])

    found = kinds.groupBy("place.row").agg(F.collect_list(F.struct("kind", "core", "place.at")).alias("found"))
    return docs.join(found, "row").mapInArrow(read, "kind long, core long, before binary, after binary")


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    if a == b:
        return len(a)
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def prefix_intervals(texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """Intervals (first, last, depth) of sorted texts that share a prefix of ``depth`` bytes and no longer one."""
    stack = [(0, 0)]
    for i in range(1, len(texts) + 1):
        depth = common(texts[i - 1], texts[i]) if i < len(texts) else -1
        first = i - 1
        while stack and stack[-1][1] > depth:
            first, top = stack.pop()
            yield first, i - 1, top
        if not stack or stack[-1][1] < depth:
            stack.append((first, depth))


def shared_passages(before: list[bytes], after: list[bytes], room: int = BLOCK - 1) -> dict[int, tuple[int, int]]:
    """For each surrounding of a core that shares passages with another, how many bytes before the core they begin: least and most.

    All of them contain the core, so together they cover one span.
    """
    out: dict[int, tuple[int, int]] = {}
    order = sorted(range(len(after)), key=after.__getitem__)
    back = [b[::-1] for b in before]
    for first, last, depth in prefix_intervals([after[k] for k in order]):
        members = sorted(order[first:last + 1], key=back.__getitem__)
        reach = [common(back[a], back[b]) for a, b in zip(members, members[1:])]
        for k, member in enumerate(members):
            far = max(reach[max(0, k - 1):k + 1], default=-1)
            if far >= room - depth:
                low, high = out.get(member, (room, 0))
                out[member] = min(low, room - depth), max(high, far)
    return out


def shared_ranges(docs: DataFrame, kinds: DataFrame, length: int, lot: int = LOT) -> DataFrame:
    """For all kinds (kind, core, n, place) that share passages, how many bytes before the core these begin:
    kind, low, high. A kind may have a few rows."""
    room = BLOCK - 1
    copies = kinds.where("n > 1").select("kind", F.lit(0).alias("low"), F.lit(room).alias("high"))
    sized = kinds.join(kinds.groupBy("core").agg(F.count(F.lit(1)).alias("members")), "core")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for members in batch.column("members").to_pylist():
                found = shared_passages([m["before"] for m in members], [m["after"] for m in members])
                out += [(members[k]["kind"], low, high) for k, (low, high) in found.items()]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.int32(), pa.int32()))],
                                                 ["kind", "low", "high"])

    grouped = with_surroundings(docs, sized.where(F.col("members") <= lot), length).groupBy("core").agg(
        F.collect_list(F.struct("kind", "before", "after")).alias("members")).select("members")
    passages = with_surroundings(docs, sized.where(F.col("members") > lot), length).select(
        "kind", "core", "before", "after", F.explode(F.sequence(F.lit(0), F.lit(room))).alias("x")).where(
        (F.col("x") <= F.length("before")) & (F.lit(room) - F.col("x") <= F.length("after"))).select("kind", "x", F.xxhash64(
            "core", "x", F.expr("substring(before, length(before) - x + 1, x)"), F.expr(f"substring(after, 1, {room} - x)")).alias("passage"))
    often = passages.groupBy("passage").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    single = passages.join(often, "passage").select("kind", F.col("x").alias("low"), F.col("x").alias("high"))
    single = single.groupBy("kind").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    return copies.unionByName(grouped.mapInArrow(scan, "kind long, low int, high int")).unionByName(single)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte spans of documents (row, text, ...) covered by passages that also start elsewhere:
    row, spans (start * 2**32 + end), possibly overlapping and ending beyond the text.

    Rows with the same ``row`` must be copies of each other. After the cores are stored, all steps form one plan,
    in which Spark shuffles the texts once and uses them again.
    """
    spark = docs.sparkSession
    found = find_cores(docs.select("row", "text"), length)
    again = found.groupBy("core").agg(F.count(F.lit(1)).alias("n"), F.min("kind").alias("x"), F.max("kind").alias("y")).where(
        "n > 1").select("core", (F.col("x") != F.col("y")).alias("mixed"))
    folder = f"{checkpoint_root(spark)}/repeats/{uuid.uuid4().hex}"
    # Joined as a stored table, so that Spark can split a core with very many places.
    again.write.parquet(f"{folder}/cores")
    found.join(spark.read.parquet(f"{folder}/cores"), "core").write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    # Where all surroundings of a core are equal, every passage around it is repeated and no bytes are compared.
    equal = places.where("not mixed").select("row", (F.col("at") - BLOCK + 1).alias("start"), (F.col("at") + length).alias("end"))
    mixed = places.where("mixed")
    kinds = mixed.groupBy("kind").agg(F.first("core").alias("core"), F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "at")).alias("place"))
    ranges = shared_ranges(docs, kinds, length)
    partly = mixed.select("row", "at", "kind").join(ranges, "kind").select(
        "row", (F.col("at") - F.col("high")).alias("start"), (F.col("at") - F.col("low") + length).alias("end"))
    packed = F.shiftleft(F.greatest("start", F.lit(0)).cast("long"), 32) + F.col("end")
    return equal.unionByName(partly).groupBy("row").agg(F.collect_set(packed).alias("spans"))


def merged_spans(spans: np.ndarray, size: int) -> np.ndarray:
    """Spans (start * 2**32 + end) cut at ``size`` and joined where they touch: rows of start and end."""
    spans = np.sort(spans)
    start, end = spans >> 32, np.maximum.accumulate(np.minimum(spans & 0xFFFFFFFF, size))
    apart = np.flatnonzero(start[1:] > end[:-1])
    return np.stack([start[np.concatenate([[0], apart + 1])], end[np.concatenate([apart, [len(end) - 1]])]], axis=1)


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Documents (doc_id, text) with their repeated bytes: doc_id, n_bytes, removed (spans in order), remaining (bytes)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.row_slices(batch, "text"):
                data, offsets = W.text_buffer(part.column("text"))
                removed, remaining = [], []
                for k, spans in enumerate(part.column("spans")):
                    raw, gone = data[offsets[k]:offsets[k + 1]], []
                    if spans.is_valid:
                        gone = merged_spans(spans.values.to_numpy(), len(raw)).tolist()
                    edges = [0, *(x for span in gone for x in span), len(raw)]
                    removed.append(gone)
                    remaining.append(b"".join(raw[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed, pa.list_(pa.list_(pa.int32()))),
                     pa.array(remaining, pa.binary())], ["doc_id", "n_bytes", "removed", "remaining"])

    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("row"))
    return texts.join(repeated_spans(texts, length), "row", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<array<int>>, remaining binary")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What removing all repeated 400-byte passages takes from each document and leaves of it."""
    cleaned = without_repeats(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("remaining")).alias("n_removed"),
                          F.size("removed").cast("long").alias("n_spans"), F.sha2("remaining", 256).alias("kept_sha256"),
                          (F.size("removed") > 0).alias("has_repeats"))
