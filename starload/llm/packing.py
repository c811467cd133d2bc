"""Packing documents into training sequences so that similar documents stand side by side.

Each document's tokens are hashed into a vector, the vector is projected to a few
dimensions, and the point's place on a Hilbert curve becomes the document's sort key:
neighbours on the curve are neighbours in space. The documents are range-sorted by the
key and laid end to end, and the line of tokens is cut into sequences of equal length.
So only the very last sequence needs padding.

Many equal documents have one key; the sort goes on by the number of the row, so they are
spread over tasks like any others. Offsets come from one sum for each task.

A null text counts as empty, and every document ends with one end mark, empty ones too.
A null doc_id is kept, and repeated rows are documents of their own. An empty table gives
no rows; columns other than doc_id and text play no part.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starload.session import ensure_checkpoint_dir, new_work_dir

# The units that byte-level BPE encodes apart.
UNITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DIMENSIONS = 4
BITS = 15
BUCKETS = 256
BATCH_CHARS = 2_000_000


class Encoder:
    """Token ids of texts by the tokenizer in a file, a byte-level BPE that splits texts into ``UNITS``.

    tiktoken does the work with the file's vocabulary, several times as fast. The ids are the
    same if every token's own text gives just that token: then only one merge can make it.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [byte for byte in range(256) if byte not in own]
        # The file writes these bytes as characters of the same number, the others as those from 256 on.
        byte_of = {chr(byte): byte for byte in own} | {chr(256 + i): byte for i, byte in enumerate(others)}
        special = {token.content: i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if token not in special}
        self.fast = tiktoken.Encoding(path, pat_str=UNITS, mergeable_ranks=ranks, special_tokens=special)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all").astype(self.type)
        except ValueError:  # tiktoken gives up on very long runs of white space
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.type)


@cache
def encoder(path: str) -> Encoder:
    """One encoder for each Python process."""
    return Encoder(path)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each point, given as whole coordinates below 2 ** bits.

    After J. Skilling, "Programming the Hilbert curve" (2004): undo the turns of the
    smaller cubes from the largest cube down, Gray-decode, then interleave the bits.
    """
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            high = (x[i] >> level) & 1 == 1
            swapped = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swapped)
            x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros(x.shape[1], dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turned
    key = np.zeros(x.shape[1], dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> level) & 1
    return key


@cache
def projection(seed: int = 7) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=(BUCKETS, DIMENSIONS))


def curve_keys(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The Hilbert key of each document, whose tokens follow one another in ``ids``."""
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    bucket = (mixed >> np.uint64(56)).astype(np.int64)
    sign = np.where(mixed >> np.uint64(55) & np.uint64(1), 1.0, -1.0)
    cell = np.repeat(np.arange(len(lengths)), lengths) * BUCKETS + bucket
    vectors = np.bincount(cell, sign, len(lengths) * BUCKETS).reshape(-1, BUCKETS)
    norm = np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    points = (vectors / np.where(norm > 0, norm, 1)) @ projection()
    # The coordinates are about normally distributed; this curve spreads them evenly over the cells.
    even = 1 / (1 + np.exp(-1.702 * points))
    return hilbert_keys(np.minimum(even * 2**BITS, 2**BITS - 1).astype(np.int64))


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Each document's token ids with its end mark, and its key on the curve."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = encoder(tokenizer)
        end = np.array([end_id], dtype=to_ids.type)

        for batch in batches:
            texts, first, size = [], 0, 0
            for i, text in enumerate(batch["text"]):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size > BATCH_CHARS or i + 1 == len(batch):
                    ids = [np.append(to_ids(text), end) for text in texts]
                    lengths = np.array([len(x) for x in ids])
                    part = batch.slice(first, len(ids))
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"], part["row"], pa.array(curve_keys(np.concatenate(ids), lengths)), pa.array(lengths),
                         pa.array([x.tobytes() for x in ids], pa.binary())],
                        ["doc_id", "row", "key", "doc_tokens", "ids"])
                    texts, first, size = [], i + 1, 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text").mapInArrow(
        encode, f"doc_id {kind}, row long, key long, doc_tokens long, ids binary")


def lay_end_to_end(documents: DataFrame) -> DataFrame:
    """How many tokens lie before each row's, in the order of the keys."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for part, row, n in (batch.columns for batch in batches):
            ends = before + np.cumsum(n.to_numpy())
            yield pa.RecordBatch.from_arrays([part, row, n, pa.array(ends - n.to_numpy())], ["part", "row", "doc_tokens", "before"])
            before = int(ends[-1]) if len(ends) else before

    ensure_checkpoint_dir(documents.sparkSession)
    ordered = documents.select("key", "row", "doc_tokens").repartitionByRange("key", "row").sortWithinPartitions("key", "row")
    summed = ordered.select(F.spark_partition_id().alias("part"), "row", "doc_tokens").mapInArrow(
        add_up, "part int, row long, doc_tokens long, before long").checkpoint()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = summed.groupBy("part").agg(F.sum("doc_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return summed.join(parts, "part").select("row", (F.col("offset") + F.col("before")).alias("first"))


def pack(docs: DataFrame, tokenizer: str | None = None, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut the documents' tokens into pieces and place them in sequences of ``length`` tokens.

    Columns: doc_id, start (the document's tokens before the piece), length, ids (little-endian
    unsigned 32-bit numbers), doc_tokens, sequence_id and offset, the piece's place there.
    ``tokenizer`` is the file of a byte-level BPE tokenizer, by default one in ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "packing")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Written once, because the sort needs the keys before the ids can be cut.
    encode_documents(docs, tokenizer, end_id).write.option("compression", "zstd").parquet(path)
    encoded = spark.read.parquet(path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            document, rows = [], []
            for i, (n, first, ids) in enumerate(zip(*(batch[c].to_pylist() for c in ("doc_tokens", "first", "ids")))):
                tokens = np.frombuffer(ids, dtype=f"<u{len(ids) // n}").astype("<u4")
                start = 0
                while start < n:
                    sequence_id, offset = divmod(first + start, length)
                    size = min(n - start, length - offset)
                    document.append(i)
                    rows.append((start, size, tokens[start : start + size].tobytes(), n, sequence_id, offset))
                    start += size
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(document)), *map(pa.array, zip(*rows))],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    placed = encoded.join(lay_end_to_end(encoded), "row").select("doc_id", "doc_tokens", "first", "ids")
    return placed.mapInArrow(cut, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def sequences(pieces: DataFrame, length: int = 1024) -> DataFrame:
    """The packed sequences: sequence_id and ids, padded with zeros to ``length`` unless their length is a power of two."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(in_order, F.lit(b""), lambda held, piece: F.concat(held, piece["ids"]))
    tokens = (F.length("ids") / 4).cast("long")
    return pieces.groupBy("sequence_id").agg(ids.alias("ids")).withColumn(
        "ids", F.when(F.bit_count(tokens) == 1, F.col("ids")).otherwise(F.rpad("ids", F.lit(4 * length), F.lit(b"\x00"))))
