"""Exact top-k search by inner product, from lists sorted by component.

For each dimension the vectors of a block are listed by that component's
value. Queries read all lists at once, from the end that favours them, and never
jump to a vector. What is read of a vector gives a lower and an upper
bound of its score; the k best lower bounds rule out every vector whose upper
bound is smaller. Once few vectors can still qualify, their scores are resolved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block, and queries that are compared with it together.
BLOCK, QUERIES = 8192, 256


class SortedLists:
    """A block's vectors, and for each component the order of their places by its value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(np.float64)
        self.order = np.argsort(self.vectors, axis=0, kind="stable")

    def _bounds(self, queries: np.ndarray, start: int, stop: int, read: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Read places ``start`` to ``stop`` of every list; then the least and largest score each vector can have.

        ``read`` has a mark for what is read from the lists' upper and lower ends.
        """
        lower = upper = 0.0
        for side, (order, marks) in enumerate(zip((self.order[::-1], self.order), read)):
            np.put_along_axis(marks, order[start:stop], True, axis=0)
            weights = np.maximum(queries, 0) if side == 0 else np.minimum(queries, 0)
            next_value, last_value = (np.take_along_axis(self.vectors, order[[i]], axis=0) for i in (stop - 1, -1))
            upper = upper + weights @ np.where(marks, self.vectors, next_value).T
            lower = lower + weights @ np.where(marks, self.vectors, last_value).T
        return lower, upper

    def best(self, queries: np.ndarray, k: int, own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and scores of the k best vectors but that of its own id; ties to the smaller id."""
        count = len(self.ids)
        most = min(k + 1, count)  # one of the best may be the query's own
        can_win = np.ones((len(queries), count), dtype=bool)
        asking = np.arange(len(queries))
        read = [np.zeros(self.vectors.shape, dtype=bool) for _ in range(2)]
        start, stop = 0, count // 2
        while len(asking) and start < stop:
            lower, upper = self._bounds(queries[asking], start, stop, read)
            can_win[asking] = upper >= np.partition(lower, count - most, axis=1)[:, [count - most]]
            asking = asking[can_win[asking].sum(axis=1) > max(most, count // 16)]
            start, stop = stop, (stop + count) // 2
        for query, left, name in zip(queries, can_win, own):
            left = np.flatnonzero(left & (self.ids != name))
            scores = self.vectors[left] @ query
            first = np.lexsort((left, -scores))[:k]
            yield self.ids[left[first]], scores[first].astype(np.int64)


def _table(rows: list[pa.RecordBatch], width: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of some rows; shorter vectors are filled with zeros."""
    table = pa.Table.from_batches(rows)
    ids, vectors = table["id"].to_numpy(), table["vector"].combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(ids), max(width, int(sizes.max()))), dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return ids, out


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """The batch cut where the block changes or its queries begin: block, whether these are queries, and rows."""
    blocks, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "asks"))
    edges = np.flatnonzero((blocks[1:] != blocks[:-1]) | (asks[1:] != asks[:-1])) + 1
    for start, stop in zip([0, *edges], [*edges, len(blocks)]):
        if start < stop:
            yield int(blocks[start]), bool(asks[start]), batch.slice(start, stop - start)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the largest inner product for each query.

    Both tables have ``id`` (long) and ``vector`` (array of long). Returns
    ``query_id``, ``rank`` (from 1), ``id`` and ``score``; ties go to the
    smaller id, and a query never finds the vector of its own id. Rows with a
    null id, vector or component take no part. Of rows that repeat an id, the
    one with the smallest vector counts. A shorter vector counts as if it ended
    in zeros. Products of components must stay below 2 ** 53 in sum.

    Vectors are dealt into blocks by a hash of the id, and every query goes to
    every block. A task reads the vectors of a block once and then its queries
    row by row, so it holds one block and a few queries, however many there are.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, lists = None, [], None
        for batch in batches:
            for number, asks, part in _runs(batch):
                if number != block:
                    block, held, lists = number, [], None
                if not asks:
                    held.append(part)
                    continue
                if held:
                    lists, held = SortedLists(*_table(held)), []
                for start in range(0, len(part) if lists else 0, QUERIES):
                    width = lists.vectors.shape[1]
                    ids, table = _table([part.slice(start, QUERIES)], width)
                    found = [*lists.best(table[:, :width].astype(np.float64), k, ids)]
                    sizes = [len(x) for x, _ in found]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(ids, sizes)), pa.array(np.concatenate([x for x, _ in found])), pa.array(np.concatenate([s for _, s in found]))],
                        ["query_id", "id", "score"])

    def usable(df: DataFrame) -> DataFrame:
        whole = df.where("id is not null and vector is not null").where(~F.exists("vector", lambda x: x.isNull()))
        return whole.groupBy("id").agg(F.min("vector").alias("vector"))

    queries, vectors = usable(queries), usable(vectors)
    blocks = -(-vectors.count() // BLOCK) or 1
    dealt = vectors.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "id", "vector")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "id", "vector")
    pairs = dealt.unionByName(asked).repartition(blocks, "block").sortWithinPartitions("block", "asks")
    found = pairs.mapInArrow(rows, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
