"""Near-duplicate documents by MinHash with sequential Bayesian verification.

A document is the set of its five-word shingles. Its MinHash signature is cut into
bands, and documents that agree on a band are candidates. Within such a bucket,
signatures are compared in batches: after each, the posterior chance that a pair
reaches the threshold is known from its matches so far, and pairs for which it is
below the chosen miss probability are dropped. What survives is verified exactly on
the full shingle sets.

Documents with equal sets are one row from the start, so a group of exact copies of
any size costs nothing. For the others, only connected groups are asked for, so the
pairs most likely to link are verified first, as a spanning forest of each bucket.
In a second pass, all survivors between different groups are verified inside their
bucket, to which the full sets are sent. Large buckets are cut into lots that meet two
by two, and a task returns a forest, never all pairs.

Null and empty texts, and those of white space only, have an empty set and link with
nothing. A text of fewer than five words is one shingle. Repeated rows are equal
sets; rows with a null id are left out. An empty table gives an empty result.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import words as W
from tessera.llm.graph import components
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

SHINGLE = 5
BANDS, ROWS = 24, 5
BATCH = 24   # signature values compared between two looks at the posterior
LOT = 2048
MISS = 1e-4  # chance of dropping a pair that reaches the threshold


def _multipliers() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(5)
    return (draw.integers(1, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1),
            draw.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32))


def distinct_runs(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in order, and where each text's begin."""
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((values, doc))
    values, doc = values[order], doc[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (doc[1:] != doc[:-1])
    return values[new], np.searchsorted(doc[new], np.arange(len(first)))


def shingle_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, and where each text's begin."""
    data, offsets = W.text_buffer(batch.column("text"))
    starts, ends, first = W.word_bounds(data, offsets)
    return distinct_runs(*W.shingle_hashes(W.word_hashes(data, starts, ends), first, SHINGLE))


def sign_documents(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, two hashes of the whole set, its band keys and its signature (16 bits a value)."""
    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors, shifts = _multipliers()
        for batch in batches:
            for part in W.row_slices(batch, "text", 1 << 20):
                sets, first = shingle_sets(part)
                counts = np.diff(first)
                some = counts > 0
                heads = first[:-1][some]
                low = (sets >> np.uint64(32)).astype(np.uint32)
                signature = np.zeros((part.num_rows, len(factors)), np.uint32)
                keys = np.zeros((2, part.num_rows), np.uint64)
                if len(heads):
                    for k, (factor, shift) in enumerate(zip(factors, shifts)):
                        signature[some, k] = np.minimum.reduceat(low * factor + shift, heads)
                    keys[0, some] = np.add.reduceat(sets, heads)
                    keys[1, some] = np.add.reduceat(W.mix64(sets), heads)
                bands = np.zeros((part.num_rows, BANDS), np.uint64)
                for k in range(ROWS):
                    bands = W.mix64(bands * np.uint64(31) + signature[:, k::ROWS] + np.uint64(1))
                bands = W.mix64(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                short = W.mix64(signature.astype(np.uint64)).astype(np.uint16)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(counts), pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(part.num_rows + 1, dtype=np.int32) * BANDS, pa.array(bands.ravel())),
                    pa.array([row.tobytes() for row in short], pa.binary())],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(sign, schema)


@functools.cache
def least_matches(threshold: float, miss: float = MISS) -> tuple[int, ...]:
    """For each number of compared values, the fewest matches at which the posterior chance of
    similarity >= ``threshold`` (uniform prior) is still ``miss`` or more."""
    out = []
    for n in range(BANDS * ROWS + 1):
        below, m = 0.0, -1
        while below < miss:
            m += 1
            below += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return tuple(out)


def survivors(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and matches of the pairs of signatures that no batch rules out."""
    least = least_matches(threshold)
    rows, columns = np.arange(len(left)), np.arange(len(right))
    matches = np.zeros((len(left), len(right)), np.uint8)
    for n in range(0, left.shape[1], BATCH):
        for k in range(n, min(n + BATCH, left.shape[1])):
            matches += left[rows, k][:, None] == right[columns, k][None]
        alive = matches >= least[min(n + BATCH, left.shape[1])]
        a, b = alive.any(axis=1), alive.any(axis=0)
        matches = np.where(alive, matches, 0)[a][:, b]
        rows, columns = rows[a], columns[b]
    i, j = np.nonzero(matches)
    return rows[i], columns[j], matches[i, j]


def spanning_forest(n: int, a: np.ndarray, b: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A forest over nodes 0..n-1 that joins what the pairs join, by the heaviest pairs."""
    root = np.arange(n)
    kept_a, kept_b = [], []
    while len(a):
        order = np.lexsort((b, a, -weight.astype(int)))
        a, b, weight = a[order], b[order], weight[order]
        ends = np.concatenate([root[a], root[b]])
        at = np.concatenate([np.arange(len(a))] * 2)
        first = np.full(n, len(a))
        np.minimum.at(first, ends, at)
        pick = np.unique(first[first < len(a)])
        kept_a.append(a[pick])
        kept_b.append(b[pick])
        x, y = root[a[pick]], root[b[pick]]
        while True:
            low = root.copy()
            np.minimum.at(low, x, root[y])
            np.minimum.at(low, y, root[x])
            low = low[low]
            if np.array_equal(low, root):
                break
            root = low
        apart = root[a] != root[b]
        a, b, weight = a[apart], b[apart], weight[apart]
    return np.concatenate(kept_a or [np.zeros(0, int)]), np.concatenate(kept_b or [np.zeros(0, int)])


def pair_survivors(signatures: np.ndarray, a: np.ndarray, b: np.ndarray, threshold: float):
    """As survivors(), for given pairs of places."""
    least = least_matches(threshold)
    matches = np.zeros(len(a), np.uint8)
    for n in range(0, signatures.shape[1], BATCH):
        matches += (signatures[a, n:n + BATCH] == signatures[b, n:n + BATCH]).sum(axis=1, dtype=np.uint8)
        alive = matches >= least[min(n + BATCH, signatures.shape[1])]
        a, b, matches = a[alive], b[alive], matches[alive]
    return a, b, matches


def pairs_within(first: np.ndarray, chosen: np.ndarray, most: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of places inside each chosen run (n+1 bounds), in parts of about ``most``."""
    after = (np.repeat(first[1:], np.diff(first)) - np.arange(first[0], first[-1]) - 1) * np.repeat(chosen, np.diff(first))
    total = np.concatenate([[0], np.cumsum(after)])
    start = 0
    while start < len(after):
        stop = max(start + 1, int(np.searchsorted(total, total[start] + most, side="right")) - 1)
        a = np.repeat(np.arange(start, stop), after[start:stop])
        yield first[0] + a, first[0] + a + 1 + np.arange(len(a)) - (total[a] - total[start])
        start = stop


def similar(a: frozenset, b: frozenset, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union."""
    shared = len(a & b)
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def bucket_forest(signed: DataFrame, percent: int, exact: bool) -> DataFrame:
    """Pairs (a, b) of documents (doc_id, component, bands, signature, shingles) of different components.

    They are a spanning forest of each bucket's surviving pairs; if ``exact``, of those that the full sets confirm.
    Signatures and sets go only to buckets with two components or more.
    """
    keys = signed.select("doc_id", "component", F.explode("bands").alias("band"))
    full = keys.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("x"), F.max("component").alias("y"))
    full = full.where("x <> y").select("band", F.ceil(F.col("n") / LOT).cast("int").alias("lots"))
    places = keys.select("doc_id", "band").join(full, "band").groupBy("doc_id").agg(F.collect_list(F.struct("band", "lots")).alias("places"))
    lot = F.pmod(F.xxhash64("doc_id"), F.col("place.lots")).cast("int")
    buckets = (
        signed.select("doc_id", "component", "signature", "shingles").join(places, "doc_id")
        .select("doc_id", "component", "signature", "shingles", F.explode("places").alias("place")).withColumn("lot", lot)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("place.lots") - 1)))
        .groupBy("place.band", F.least("lot", "other").alias("low"), F.greatest("lot", "other").alias("high"))
        .agg(F.collect_list(F.struct("lot", "doc_id", "component", "signature", "shingles")).alias("members"))
        .select("low", "high", "members")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members").flatten()
            lot, ids, group = (members.field(c).to_numpy() for c in ("lot", "doc_id", "component"))
            raw, _ = W.text_buffer(members.field("signature"))
            signatures = raw.view(np.uint16).reshape(len(ids), -1)
            first = np.concatenate([[0], np.cumsum(batch.column("members").value_lengths().to_numpy())])
            low, high = batch.column("low").to_numpy(), batch.column("high").to_numpy()
            found = []
            small = (np.diff(first) <= 64) & (low == high)
            for a, b in pairs_within(first, small):
                near = group[a] != group[b]
                found.append(pair_survivors(signatures, a[near], b[near], percent / 100))
            for k in np.flatnonzero(~small):
                at = np.arange(first[k], first[k + 1])
                left, right = at[lot[at] == low[k]], at[lot[at] == high[k]]
                a, b, matches = survivors(signatures[left], signatures[right], percent / 100)
                a, b = left[a], right[b]
                fresh = (group[a] != group[b]) & ((a < b) | (low[k] != high[k]))
                found.append((a[fresh], b[fresh], matches[fresh]))
            a, b, matches = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 3
            if exact:
                sets = {k: frozenset(members.field("shingles")[k].as_py()) for k in np.unique(np.concatenate([a, b])).tolist()}
                near = np.array([similar(sets[x], sets[y], percent) for x, y in zip(a.tolist(), b.tolist())], bool)
                a, b, matches = a[near], b[near], matches[near]
            a, b = spanning_forest(len(ids), a, b, matches)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[a], ids[b])), pa.array(np.maximum(ids[a], ids[b]))], ["a", "b"])

    return buckets.mapInArrow(compare, "a long, b long").distinct()


def read_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The full shingle sets of the wanted documents: doc_id, shingles."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.row_slices(batch, "text"):
                sets, first = shingle_sets(part)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(
                    first.astype(np.int32), pa.array(sets.view(np.int64)))], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(read, "doc_id long, shingles array<long>")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have 100 * intersection >= percent * union."""
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb")), "b")
    shared = F.size(F.array_intersect("sa", "sb"))
    return both.withColumn("shared", shared).where(
        F.col("shared") * 100 >= (F.size("sa") + F.size("sb") - F.col("shared")) * percent).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a shingle similarity of ``percent`` / 100 or more:
    doc_id, n_shingles, component_id (smallest id reachable), kept (whether it is that one)."""
    checkpoint_root(docs.sparkSession)
    signed = sign_documents(docs).checkpoint()
    same_set = ["n_shingles", "set_a", "set_b"]
    filled = signed.where("n_shingles > 0")
    classes = filled.groupBy(*same_set).agg(F.min("doc_id").alias("first_id"))
    distinct = filled.join(classes.select("first_id"), F.col("doc_id") == F.col("first_id"), "left_semi").select(
        "doc_id", F.col("doc_id").alias("component"), "bands", "signature", F.lit(None).cast("array<long>").alias("shingles")).dropDuplicates(["doc_id"])
    likely = bucket_forest(distinct, percent, exact=False).checkpoint()
    wanted = likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).distinct()
    sets = read_sets(docs, wanted).dropDuplicates(["doc_id"]).checkpoint()
    links = verified(likely, sets, percent).checkpoint()
    grouped = distinct.drop("component", "shingles").join(sets, "doc_id").join(
        components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    rest = bucket_forest(grouped, percent, exact=True)
    groups = components(links.unionByName(rest).checkpoint()).withColumnRenamed("node", "first_id")
    named = classes.join(groups, "first_id", "left").select(*same_set, F.coalesce("component", "first_id").alias("component_id"))
    return signed.select("doc_id", *same_set).join(named, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def near_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to 85 percent or more."""
    return near_duplicates(read_table(spark, root, "documents"), percent=85)
