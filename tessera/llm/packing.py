"""Pack tokenised documents into training sequences of a fixed length.

Documents are tokenised in parallel and cut into pieces no longer than a sequence.
Pieces are dealt to random groups of documents, and each group is packed on its
own: first-fit decreasing, where a tournament tree over the free space of the open
sequences finds the first one that fits in logarithmic time.

Null text is an empty document, which still has its end token. Repeated rows are
packed once each. An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

SEQUENCE_LENGTH = 2048
END_ID = 1
GROUP_CHARACTERS = 1 << 23
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>, lot long"


class ByteTokenizer:
    """Byte-level BPE ids, as the tokenizer file in ``folder`` gives them.

    The same vocabulary stored as ranks is read by a faster library; texts that
    hold the name of a special token go through the tokenizer file itself.
    """

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.ranks = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.path, self.whole = os.path.join(folder, "byte_bpe_50k.json"), None

    def ids(self, text: str) -> np.ndarray:
        if "<|endoftext|>" in text:
            if self.whole is None:
                from tokenizers import Tokenizer

                self.whole = Tokenizer.from_file(self.path)
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.ranks.encode_ordinary(text), "<u4")


def cut_documents(docs: DataFrame, tokenizer_dir: str, length: int = SEQUENCE_LENGTH, keep_ids: bool = True) -> DataFrame:
    """Tokenise documents (doc_id, text, lot), end each with the end token, and cut them
    into pieces of ``length`` ids and a rest. ``ids`` is null unless ``keep_ids``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(tokenizer_dir)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, out = batch.slice(at, 500), []
                for doc_id, text, lot in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "lot"))):
                    ids = np.append(tokenizer.ids(text or ""), np.uint32(END_ID)).astype("<u4")
                    for start in range(0, len(ids), length):
                        piece = ids[start:start + length]
                        out.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids),
                                    piece.astype(np.int32) if keep_ids else None, lot))
                kinds = (pa.int64(),) * 5 + (pa.list_(pa.int32()), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                                 ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", "lot"])

    return docs.select("doc_id", "text", "lot").mapInArrow(cut, PIECE)


def first_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Put each length, in the given order, into the first bin with room; returns bin and offset of each.

    Leaves of the tree hold the free space of the bins, and every inner node the larger of its children's.
    """
    width = 1 << max(1, int(len(lengths) - 1).bit_length())
    free = [capacity] * (2 * width)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, need in enumerate(lengths.tolist()):
        node = 1
        while node < width:
            node *= 2
            if free[node] < need:
                node += 1
        bins[i], offsets[i] = node - width, capacity - free[node]
        free[node] -= need
        while node > 1:
            node //= 2
            top = max(free[2 * node], free[2 * node + 1])
            if free[node] == top:
                break
            free[node] = top
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Give every piece (doc_id, start, length, lot, ...) a sequence_id and its offset there."""

    def pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        # Rows stay where they are, so that their token ids are never copied.
        order = pc.sort_indices(rows, [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]).to_numpy()
        bins, offsets = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        bins[order], offsets[order] = first_fit(rows["length"].to_numpy()[order], capacity)
        return rows.append_column("sequence_id", pa.array((key[0].as_py() << 32) + bins)).append_column("offset", pa.array(offsets))

    kinds = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    return pieces.groupBy("lot").applyInArrow(pack, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_LENGTH,
                   group_characters: int = GROUP_CHARACTERS, keep_ids: bool = True) -> DataFrame:
    """Pieces of all documents with their place: sequence_id and offset.

    Documents are dealt at random to groups of about ``group_characters`` of text, so a
    group takes the same memory however many or long the documents are. Sequences are padded to
    ``capacity`` by the reader; one whose length is a power of two may stay as it is.
    """
    size = docs.agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1)).first()[0] or 0
    groups = -(-size // group_characters) or 1
    lot = F.pmod(F.xxhash64("doc_id", "text", F.lit("lot")), F.lit(groups))
    pieces = cut_documents(docs.select("doc_id", "text", lot.alias("lot")), tokenizer_dir or os.environ["TOKENIZER_DIR"],
                           capacity, keep_ids)
    return pack_pieces(pieces if keep_ids else pieces.drop("ids"), capacity).drop("lot")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    return pack_documents(read_table(spark, root, "documents")).drop("ids")
