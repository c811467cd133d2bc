"""Passages that several documents share: equal pieces of text, and lines alike by MinHash banding.

Two sorts of paragraphs are compared. Lines of SHINGLE words or more are taken
whole: the minima of universal hashes over a line's shingles make its bucket
keys, and lines that share a key are compared on their exact shingle sets.

Copied passages can also begin and end in mid-line, so pieces are cut where the
words themselves say so: a run of LENGTH words is a piece if, of its shingles,
the first or the last has the smallest hash. Pieces are compared for equality.
Which runs are pieces doesn't depend on the text around them, and every SAME
words hold a whole one. This finds near copies too: if single words are
replaced, inserted or left out in a passage of 44 words or more and 80 % of the
shingles stay the same, SAME words in a row do.

Paragraphs of equal words are one node. Only nodes and bucket keys are exchanged
for all paragraphs. Whatever else is needed of the paragraphs that met others is
read from the texts again; a bit filter of fixed size leaves out most of the rest
before rows are exchanged, and a join decides. Nodes joined by a chain of links
form one cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.components import connected_components, cut_lineage
from starload.llm.hashing import UniversalMinima, mix, run_hashes, shingle_hashes, word_hashes

SHINGLE = 5
LENGTH = 14
#: So many words always hold a piece.
SAME = 2 * LENGTH - SHINGLE - 1
#: Bucket keys of a line, and minima in each. Equal lines always meet; at 80 % similarity two miss each other twice in a thousand times.
BANDS, ROWS = 6, 2
#: Lines of one bucket that are compared with each other in one block.
BLOCK = 500
#: The filter has a bit for each value of so many leading bits of a hash: 32 MB, whatever the number of hashes in it.
FILTER_BITS = 28
#: Clusters with more than this part of all places are joined without bringing their places together.
HOT = 1000
_MINIMA = UniversalMinima(BANDS * ROWS, seed=2)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def piece_starts(shingles: np.ndarray) -> np.ndarray:
    """First words of the pieces; ``shingles`` are all shingles of a text of LENGTH words or more, in order."""
    width = LENGTH - SHINGLE + 1
    least = _sliding(shingles, width, np.minimum)
    return np.flatnonzero((shingles[: len(least)] == least) | (shingles[width - 1 :] == least))


class _Text:
    """A text's words, and its paragraphs: lines of SHINGLE words or more, by first word and number of words."""

    def __init__(self, text: str | None):
        self.codes = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
        self.words, self.starts, self.ends = word_hashes(text)
        self.shingles = shingle_hashes(self.words, SHINGLE) if len(self.words) >= SHINGLE else self.words[:0]
        self.line_of = np.cumsum((self.codes == 0x0A) | (self.codes == 0x0D))[self.starts]
        first = np.flatnonzero(np.diff(self.line_of, prepend=-1))
        size = np.diff(first, append=len(self.words))
        self.first, self.size = first[size >= SHINGLE], size[size >= SHINGLE]

    def lines(self) -> np.ndarray:
        """Node of each line."""
        return run_hashes(self.words, self.first, self.size)

    def line_shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """The shingles of all lines, laid end to end, and where each line's begin."""
        inside = self.line_of[: len(self.shingles)] == self.line_of[SHINGLE - 1 :]
        count = self.size - SHINGLE + 1
        return self.shingles[inside], np.cumsum(count) - count

    def pieces(self) -> tuple[np.ndarray, np.ndarray]:
        """First word and node of each piece."""
        if len(self.words) < LENGTH:
            return self.first[:0], self.words[:0]
        at = piece_starts(self.shingles)
        return at, run_hashes(self.words, at, np.full(len(at), LENGTH))


def _filter(hashes: DataFrame) -> np.ndarray:
    """The bits of the hashes in the only column, 64 in each number."""
    found = hashes.select(F.shiftrightunsigned(hashes.columns[0], 64 - FILTER_BITS).alias("bit"))
    table = found.groupBy(F.expr("shiftright(bit, 6)").alias("at")).agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits")).toArrow()
    bits = np.zeros(2 ** (FILTER_BITS - 6), dtype=np.int64)
    bits[table["at"].to_numpy()] = table["bits"].to_numpy()
    return bits.view(np.uint64)


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash can be in the filter."""
    bit = hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return (bits[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _rows(docs: DataFrame, schema: str, of_text: Callable[[_Text], tuple], among: DataFrame | None = None) -> DataFrame:
    """What ``of_text`` makes of each text, a tuple of columns; the doc_id is added if ``schema`` begins with it.

    ``among`` is a list of hashes, written before: only rows whose column of the
    same name can be in it are returned, with few others.
    """
    names = [field.split()[0] for field in schema.split(", ")]
    bits = docs.sparkSession.sparkContext.broadcast(_filter(among)) if among else None
    among_name = among.columns[0] if among else None

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [of_text(_Text(text.as_py())) for text in batch.column("text")]
            if not parts:
                continue
            columns = [pa.array(np.concatenate(x)) if isinstance(x[0], np.ndarray) else pa.array([y for z in x for y in z], pa.binary()) for x in zip(*parts)]
            if names[0] == "doc_id":
                columns.insert(0, batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(parts)), [len(x[0]) for x in parts]))))
            made = pa.RecordBatch.from_arrays(columns, names)
            yield made.filter(pa.array(_passes(bits.value, made.column(among_name).to_numpy()))) if bits else made

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(rows, schema)


def _line_keys(text: _Text) -> tuple[np.ndarray, np.ndarray]:
    """Bucket key and node of each distinct line, once for each band."""
    shingles, begins = text.line_shingles()
    if not len(begins):
        return begins.astype(np.int64), begins.astype(np.int64)
    node, distinct = np.unique(text.lines(), return_index=True)
    least = np.minimum.reduceat(_MINIMA.values(shingles), begins, axis=1)[:, distinct].astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)[:, None] << np.uint64(32)
    for row in range(ROWS):
        key = mix(key + least[row::ROWS])
    return key.ravel().view(np.int64), np.tile(node, BANDS).view(np.int64)


def _keys(text: _Text) -> tuple[np.ndarray, np.ndarray]:
    """Bucket keys and nodes of the lines, and each distinct node as a key with 0 for its node."""
    key, node = _line_keys(text)
    own = np.unique(np.concatenate([text.lines(), text.pieces()[1]])).view(np.int64)
    return np.concatenate([key, own]), np.concatenate([node, np.zeros_like(own)])


def _line_sets(text: _Text) -> tuple[np.ndarray, list[bytes]]:
    """Node and shingles of each line."""
    shingles, begins = text.line_shingles()
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    return text.lines().view(np.int64), [x.tobytes() for x in np.split(short, begins[1:])] if len(begins) else []


def _places(text: _Text) -> tuple[np.ndarray, ...]:
    """First and last-plus-one word, first and last-plus-one character, and node of each paragraph."""
    at, node = text.pieces()
    word, stop = np.concatenate([text.first, at]), np.concatenate([text.first + text.size, at + LENGTH])
    place = np.concatenate([[0], np.cumsum((text.codes & 0xC0) != 0x80)])
    return word, stop, place[text.starts[word]], place[text.ends[stop - 1]], np.concatenate([text.lines(), node]).view(np.int64)


def _matching(docs: DataFrame, schema: str, of_text: Callable[[_Text], tuple], chosen: DataFrame) -> DataFrame:
    """The rows that ``of_text`` makes, joined with ``chosen`` by the first column of ``chosen``, which is written first."""
    chosen = cut_lineage(chosen)
    key = chosen.columns[0]
    return _rows(docs, schema, of_text, among=chosen.select(key)).join(chosen, key)


def _links(blocks: DataFrame, min_percent: int) -> DataFrame:
    """Links between the similar lines of each block: enough to join all that belong together."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int]] = []
            for items in batch.column("items").to_pylist():
                sets = [set(memoryview(x["shingles"]).cast("I")) for x in items]
                group = list(range(len(items)))
                for i, own in enumerate(sets):
                    for j in range(i):
                        shared = len(own & sets[j]) if group[i] != group[j] else 0
                        if shared and 100 * shared >= min_percent * (len(own) + len(sets[j]) - shared):
                            found.append((items[i]["node"], items[j]["node"]))
                            group = [group[i] if g == group[j] else g for g in group]
            yield pa.RecordBatch.from_pydict({"a": [a for a, _ in found], "b": [b for _, b in found]}, pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return blocks.mapInArrow(rows, "a long, b long").distinct()


def _alike(docs: DataFrame, buckets: DataFrame, min_percent: int) -> DataFrame:
    """node and component of the lines that are similar to others; ``buckets`` are those with several nodes."""
    members = cut_lineage(_matching(docs, "bucket long, node long", _line_keys, buckets).distinct())
    sets = _matching(docs, "node long, shingles binary", _line_sets, members.select("node").distinct())
    sets = cut_lineage(sets.groupBy("node").agg(F.any_value("shingles").alias("shingles")))
    # similar lines mostly share all their buckets; one bucket of the same nodes is enough
    sizes = (members.groupBy("bucket").agg(F.count("*").alias("nodes"), F.bit_xor(F.xxhash64("node")).alias("which"))
             .groupBy("nodes", "which").agg(F.min("bucket").alias("bucket"))
             .select("bucket", F.ceil(F.col("nodes") / BLOCK).cast("int").alias("parts")))
    blocks = (members.join(sizes, "bucket").join(sets, "node").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .groupBy("bucket", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
              .agg(F.collect_list(F.struct("node", "shingles")).alias("items")).select("items"))
    return connected_components(_links(blocks, min_percent))


def _in_several(placed: DataFrame) -> DataFrame:
    """The places of clusters that occur in several documents, with the ``first`` of these."""
    shared = cut_lineage(placed.groupBy("cluster_id").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("places"))
                         .where("first < last").drop("last"))
    # fewer than HOT clusters can be so large, so their list can be sent to every task
    large = F.col("places") * HOT > placed.count()
    hot, others = (shared.where(x).drop("places") for x in (large, ~large))
    return placed.join(F.broadcast(hot), "cluster_id").unionByName(
        placed.join(F.broadcast(hot.select("cluster_id")), "cluster_id", "left_anti").join(others, "cluster_id"))


def shared_passages(docs: DataFrame, min_percent: int = 80) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that occur in more than one document.

    Returns one row for each place of a passage: ``doc_id``, ``start`` and
    ``end`` (characters from 0, end exclusive), ``cluster_id`` (equal for copies
    of one passage) and ``kept`` (true for the copies in the smallest doc_id,
    which can stay when the others are cut). Where only some copies share the
    words next to a passage, these are a cluster of their own.

    Lines of SHINGLE words or more are found whole, if ``min_percent`` of their
    shingles are the same. Of passages that begin or end in mid-line, the words
    that are the same are found: all runs of SAME words, and some from LENGTH
    words on. At either end of a run up to SAME - LENGTH words may be missing.

    Lines of fewer than SHINGLE words are found only as part of longer passages.
    Null texts and rows without a doc_id have no passages. Passages that repeat
    within one document only, or in rows that repeat one doc_id, aren't shared.
    """
    met = cut_lineage(_rows(docs, "bucket long, node long", _keys).groupBy("bucket")
                      .agg(F.count("*").alias("n"), F.min("node").alias("low"), F.max("node").alias("high"))
                      .where("n > 1 and (low < high or low = 0)").select("bucket", "low", "high"))
    groups = cut_lineage(_alike(docs, met.where("low < high").select("bucket"), min_percent))
    equal = met.where("low = high").select(F.col("bucket").alias("node"))
    clusters = equal.join(groups, "node", "full").select("node", F.coalesce("component", "node").alias("cluster_id"))

    kind = docs.schema["doc_id"].dataType.simpleString()
    places = _matching(docs, f"doc_id {kind}, word long, stop long, start long, end long, node long", _places, clusters)
    found = _in_several(cut_lineage(places.drop("node"))).withColumn("kept", F.col("doc_id") == F.col("first"))
    in_text = Window.partitionBy("doc_id", "kept").orderBy("word", F.desc("stop"))
    reached = F.max("stop").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    return (found.withColumn("opens", F.coalesce(F.col("word") >= reached, F.lit(True)).cast("int"))
            .withColumn("passage", F.sum("opens").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "kept", "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("cluster_id", F.struct("word", -F.col("stop"))).alias("cluster_id"))
            .select("doc_id", "start", "end", "cluster_id", "kept"))
