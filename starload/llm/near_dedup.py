"""Near-duplicate documents: MinHash banding, exact confirmation, connected components.

Each document becomes its set of word shingles. Many universal hash minima of
the set form a signature, whose bands are bucket keys; documents that share a
bucket are compared by signature, then on their full sets. Documents joined by
a chain of confirmed links form one group.

Work stays in proportion to the corpus, however large a group of copies is:
documents with the same set are handled as one, every member of a bucket is
first compared with the bucket's smallest member alone, and only buckets that
still hold several groups are searched for further links, in blocks of bounded
size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.components import chosen, connected_components, cut_lineage
from starload.llm.hashing import UniversalMinima, overlap, shingle_set

#: A pair at exactly 80 % similarity misses all 24 bands of 4 minima three times in a million.
BANDS, ROWS = 24, 4
#: Pairs are confirmed if they agree on as many minima as linked ones, less so many standard deviations;
#: a pair at exactly 80 % similarity agrees on fewer about once in a million times.
SLACK = 5.0
#: Documents of one bucket that are compared with each other in one block.
BLOCK = 500


def _sketch(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, set size, digest of the set, and signature (null without words)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minima = UniversalMinima(BANDS * ROWS)
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for text in batch.column("text"):
                keys = shingle_set(text.as_py(), shingle_words)
                sizes.append(len(keys))
                digests.append(hashlib.blake2b(keys.tobytes(), digest_size=16).digest() if len(keys) else None)
                signatures.append(minima.signature(keys).view(np.int32) if len(keys) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(signatures, pa.list_(pa.int32()))], ["doc_id", "n_shingles", "digest", "signature"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {kind}, n_shingles long, digest binary, signature array<int>")


def _agreeing(a: str, b: str) -> F.Column:
    """How many minima of two signatures are equal."""
    same = F.zip_with(a, b, lambda x, y: (x == y).cast("int"))
    return F.aggregate(same, F.lit(0), lambda total, x: total + x)


def _least_agreeing(min_percent: int) -> int:
    share, count = min_percent / 100, BANDS * ROWS
    return int(count * share - SLACK * (count * share * (1 - share)) ** 0.5)


def _shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and full shingle set, as 64-bit numbers."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(x.as_py(), shingle_words).tobytes() for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, shingles binary")


def _confirm(pairs: DataFrame, docs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Those pairs (a, b) whose full shingle sets are similar enough."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("of_a"), batch.column("of_b")):
                a, b = (np.frombuffer(x.as_py(), dtype=np.uint64) for x in (a, b))
                shared = overlap(a, b)
                keep.append(100 * shared >= min_percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    pairs = cut_lineage(pairs)
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = cut_lineage(_shingle_sets(chosen(docs, ids), shingle_words).dropDuplicates(["doc_id"]))
    both = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b").select("a", "b", "of_a", "of_b")
    return cut_lineage(both.mapInArrow(rows, f"a {kind}, b {kind}"))


def _further_links(members: DataFrame, groups: DataFrame, signatures: DataFrame, docs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Links between documents that share a bucket but not yet a group, enough to join all that belong together.

    A bucket of many documents is dealt into blocks, and each pair of blocks is
    compared in one place: by signature, then on the full sets. A pair counts
    in the first bucket that it shares.
    """
    least = _least_agreeing(min_percent)

    def links(items: pa.StructArray, band: int, first: int, second: int) -> Iterator[tuple[int, int]]:
        part, groups = items.field("part").to_numpy(), items.field("in_group").to_numpy(zero_copy_only=False).copy()
        table, sets = items.field("signature").flatten().to_numpy().reshape(len(part), -1), items.field("shingles")
        left, right = np.flatnonzero(part == first), np.flatnonzero(part == second)
        for x in left:
            ys = right[right > x] if first == second else right
            ys = ys[groups[ys] != groups[x]]
            same = table[ys] == table[x]
            ys, same = (z[same.sum(axis=1) >= least] for z in (ys, same))
            ys = ys[same.reshape(len(ys), BANDS, ROWS).all(axis=2).argmax(axis=1) == band]
            own = np.frombuffer(sets[x].as_buffer(), dtype=np.uint64) if len(ys) else None
            for y in ys:
                if groups[y] != groups[x]:
                    other = np.frombuffer(sets[y].as_buffer(), dtype=np.uint64)
                    shared = overlap(own, other)
                    if 100 * shared >= min_percent * (len(own) + len(other) - shared):
                        groups[groups == groups[y]] = groups[x]
                        yield x, y

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for items, *block in zip(batch.column("items"), *(batch.column(c).to_pylist() for c in ("band", "i", "j"))):
                found = [*links(items.values, *block)]
                if found:
                    ids = items.values.field("doc")
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(side)) for side in zip(*found)], ["a", "b"])

    kind = members.schema["doc"].dataType.simpleString()
    placed = (members.join(groups.toDF("doc", "in_group"), "doc", "left")
              .withColumn("in_group", F.coalesce("in_group", "doc")))
    several = (placed.groupBy("bucket").agg(F.min("in_group").alias("g"), F.max("in_group").alias("h"), F.count("*").alias("n"))
               .where("g < h").select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts")))
    waiting = cut_lineage(placed.join(several, "bucket"))
    sets = cut_lineage(_shingle_sets(chosen(docs, waiting.select(F.col("doc").alias("doc_id")).distinct()), shingle_words).dropDuplicates(["doc_id"]))
    dealt = (waiting.join(signatures.toDF("doc", "signature"), "doc").join(sets.toDF("doc", "shingles"), "doc")
             .withColumn("part", F.pmod(F.xxhash64("doc", "bucket"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    blocks = (dealt.groupBy("bucket", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
              .agg(F.collect_list(F.struct("doc", "in_group", "part", "signature", "shingles")).alias("items")))
    return blocks.select("items", (F.col("bucket").bitwiseAND(31)).cast("int").alias("band"), "i", "j").mapInArrow(rows, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``min_percent`` of their union.

    Returns one row for each row of ``docs`` (``doc_id``, ``text``; other
    columns are ignored): ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest doc_id of its group) and ``kept`` (whether it is that document).

    A document with fewer words than a shingle takes is one shingle. Documents
    with null, empty or blank text have no shingles, are linked with nothing
    and are kept. Equal texts are one group. Rows that repeat a doc_id share
    its group. Rows without a doc_id are linked with nothing and are kept,
    with a null component_id.
    """
    sketch = cut_lineage(_sketch(docs, shingle_words))
    named = sketch.where("doc_id is not null and digest is not null")
    sets = cut_lineage(named.groupBy("digest").agg(F.min("doc_id").alias("doc"), F.any_value("signature").alias("signature")))
    signatures = sets.select("doc", "signature").dropDuplicates(["doc"])

    # the last five bits of a bucket's key are the number of its band
    keys = F.array(*[F.shiftleft(F.xxhash64(F.slice("signature", ROWS * i + 1, ROWS)), 5).bitwiseOR(i) for i in range(BANDS)])
    buckets = sets.select(F.explode(keys).alias("bucket"), "doc")
    shared = (buckets.groupBy("bucket").agg(F.min("doc").alias("lead"), F.max("doc").alias("last"))
              .where("lead < last").select("bucket", "lead"))
    members = cut_lineage(buckets.join(shared, "bucket"))

    stars = members.where("doc > lead").select(F.col("doc").alias("a"), F.col("lead").alias("b")).distinct()
    alike = (stars.join(signatures.toDF("a", "of_a"), "a").join(signatures.toDF("b", "of_b"), "b")
             .where(_agreeing("of_a", "of_b") >= _least_agreeing(min_percent)).select("a", "b"))
    same = (named.select("doc_id", "digest").join(sets.select("digest", "doc"), "digest")
            .where("doc_id > doc").select("doc_id", "doc").distinct())
    links = _confirm(alike, docs, shingle_words, min_percent)
    groups = connected_components(links)
    more = _further_links(members.select("bucket", "doc"), groups, signatures, docs, shingle_words, min_percent)
    groups = connected_components(links.union(more).union(same))

    return (sketch.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """``docs`` without all but the first document of each near-duplicate group.

    Of rows that repeat both doc_id and text, one stays; this holds for rows
    without a doc_id too, which have no group. Rows that repeat the doc_id of a
    kept document with another text all stay, and so does every row whose text
    is null or blank. All columns are kept.
    """
    surplus = cut_lineage(near_duplicates(docs, shingle_words, min_percent).where("not kept").select("doc_id").distinct())
    left = docs.join(surplus, "doc_id", "left_anti").select(docs.columns)
    repeated = cut_lineage(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select(F.col("doc_id").alias("_id")))
    if repeated.isEmpty():
        return left
    again = F.col("doc_id").eqNullSafe(F.col("_id"))
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    unsure = left.join(repeated, again, "left_semi")
    return (left.join(repeated, again, "left_anti").unionByName(unsure.where(~worded))
            .unionByName(unsure.where(worded).dropDuplicates(["doc_id", "text"])))
