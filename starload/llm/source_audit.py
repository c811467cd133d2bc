"""How the sources of each language differ in their words.

Each language keeps the terms that enough of its documents hold. A source's share of a
term is smoothed and stated in whole billionths, so that all results are exact. Two
reports come from the shares: how far each source lies from every other one of its
language, and which terms mark a source against its whole language.

The most telling terms are searched without a full sort. A term dominates another if it
has no lower count in the source, no higher count in the language and comes earlier in
UTF-8 order; then it also ranks before it, whatever the totals are. So each partition
keeps the terms that fewer than ``ranks`` others dominate (a skyband), the skybands are
merged, and only their terms are ranked by their exact values.

Null texts, languages and sources count as empty text. Documents without terms still
make their source appear. An empty table gives no rows; columns other than text, lang
and source play no part. The distances are a table of all pairs of sources of a language,
built in memory for up to a few thousand sources.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.session import ensure_checkpoint_dir

TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
BILLION = 1_000_000_000
SMOOTHING = 5
# Distinct terms that a task counts before it passes them on.
HELD_TERMS = 500_000
# Rows of one group that are gathered before its skyband is reduced again.
PENDING_ROWS = 8192


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences of each term, and documents with it, by lang and source; a null term stands for the group itself."""
    fields = "lang string, source string, term binary, n long, n_docs long"
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("n", pa.int64()), ("n_docs", pa.int64())])

    def counted(groups: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n_terms, n_docs) in groups.items():
            terms = [None, *n_terms]
            yield pa.RecordBatch.from_arrays([
                pa.repeat(pa.scalar(lang, pa.string()), len(terms)), pa.repeat(pa.scalar(source, pa.string()), len(terms)), pa.array(terms, pa.binary()),
                pa.array([0, *n_terms.values()], pa.int64()), pa.array([0, *map(n_docs.__getitem__, n_terms)], pa.int64())], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                terms = TERM.findall(text.lower())  # bytes.lower changes A-Z only
                n_terms, n_docs = groups[lang, source]
                n_terms.update(terms)
                n_docs.update(set(terms))
            if sum(len(n) for n, _ in groups.values()) > HELD_TERMS:
                yield from counted(groups)
                groups.clear()
        yield from counted(groups)

    texts = docs.select(F.coalesce("lang", F.lit("")), F.coalesce("source", F.lit("")), F.coalesce("text", F.lit("")).cast("binary"))
    return texts.mapInArrow(count, fields).groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def share(n: Column, total: Column) -> Column:
    """The smoothed share in billionths, rounded down, plus one."""
    return F.expr("1L") + F.call_function("div", F.lit(BILLION).cast("decimal(10,0)") * (n + SMOOTHING).cast("decimal(20,0)"), total.cast("decimal(20,0)"))


def shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The same as :func:`share` for arrays, by long division in steps of three digits, which no count overflows."""
    rest, whole = n + SMOOTHING, np.zeros(np.broadcast(n, total).shape, dtype=np.int64)
    for _ in range(3):
        rest = rest * 1000
        whole = whole * 1000 + rest // total
        rest = rest % total
    return whole + 1


def skyband(n: np.ndarray, n_lang: np.ndarray, terms: np.ndarray, k: int) -> np.ndarray:
    """Which terms fewer than ``k`` others dominate.

    In the order of falling n, a term's dominators come before it. Only kept ones need
    to be counted: of the dominators of a term that has k or more, the first k are kept.
    """
    order = np.lexsort((terms, n_lang, -n))
    place = np.empty(len(n), dtype=np.int64)
    place[np.argsort(terms, kind="stable")] = np.arange(len(n))
    n_lang, place = n_lang[order], place[order]
    kept = np.empty(0, dtype=np.int64)
    for start in range(0, len(n), 256):
        block = np.arange(start, min(start + 256, len(n)))
        before = ((n_lang[kept] <= n_lang[block, None]) & (place[kept] < place[block, None])).sum(axis=1)
        block, before = block[before < k], before[before < k]
        inside = np.tril((n_lang[block] <= n_lang[block, None]) & (place[block] < place[block, None]), -1)
        kept = np.concatenate([kept, block[before + inside.sum(axis=1) < k]])
    return order[kept]


def keep_skybands(terms: DataFrame, k: int) -> DataFrame:
    """Per partition and group, the terms that fewer than ``k`` others of the partition dominate."""
    columns = ["lang", "source", "term", "n", "n_lang"]

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict = {}
        waiting: dict = defaultdict(list)

        def merge(group: tuple) -> None:
            parts = waiting.pop(group) + ([groups[group]] if group in groups else [])
            term, n, n_lang = (np.concatenate(c) for c in zip(*parts))
            kept = skyband(n, n_lang, term, k)
            groups[group] = term[kept], n[kept], n_lang[kept]

        for batch in batches:
            by_group = defaultdict(list)
            lang, source, term, n, n_lang = (c.to_pylist() for c in batch.columns)
            for i, group in enumerate(zip(lang, source)):
                by_group[group].append(i)
            for group, rows in by_group.items():
                waiting[group].append((np.array([term[i] for i in rows], dtype=object), np.array([n[i] for i in rows]), np.array([n_lang[i] for i in rows])))
                if sum(len(part[0]) for part in waiting[group]) > PENDING_ROWS:
                    merge(group)
        for group in list(waiting):
            merge(group)
        for (lang, source), (term, n, n_lang) in groups.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(term), pa.string()), "source": pa.array([source] * len(term), pa.string()),
                "term": pa.array(term, pa.binary()), "n": n, "n_lang": n_lang})

    binary = terms.select("lang", "source", F.col("term").cast("binary"), "n", "n_lang")
    found = binary.mapInArrow(reduce, "lang string, source string, term binary, n long, n_lang long")
    return found.withColumn("term", F.col("term").cast("string")).select(columns)


def distances(kept: DataFrame, sources: DataFrame) -> DataFrame:
    """Sum of the differences between two sources' shares, over all terms of their language.

    ``kept`` has each term's counts by source, ``sources`` the totals of all sources of a
    language as one array. Each task adds up a square table for each language it meets.
    """
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for batch in batches:
            rows = defaultdict(list)
            lang = batch["lang"].to_pylist()
            for i, name in enumerate(lang):
                rows[name].append(i)
            for name, of_lang in rows.items():
                if name not in sums:
                    listed = batch["sources"][of_lang[0]].as_py()
                    numbers = {s["source"]: i for i, s in enumerate(listed)}
                    sums[name] = numbers, np.array([s["total"] for s in listed]), np.zeros((len(listed), len(listed)), dtype=np.int64)
                numbers, totals, table = sums[name]
                for start in range(0, len(of_lang), 1024):
                    counts = batch["counts"].take(pa.array(of_lang[start : start + 1024]))
                    n = np.zeros((len(counts), len(totals)), dtype=np.int64)
                    flat = counts.flatten()
                    term = np.repeat(np.arange(len(counts)), counts.value_lengths().to_numpy(zero_copy_only=False))
                    n[term, [numbers[s] for s in flat.field("source").to_pylist()]] = flat.field("n").to_numpy()
                    p = shares(n, totals)
                    for i in range(len(totals)):
                        table[i] += np.abs(p - p[:, i : i + 1]).sum(axis=0)
        for name, (numbers, _, table) in sums.items():
            names = list(numbers)
            for i, source in enumerate(names):
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(names)), pa.array([source] * len(names)), pa.array(names), pa.array(table[i])], schema=schema)

    both = kept.join(sources, "lang").select("lang", "counts", "sources")
    parts = both.mapInArrow(add_up, "lang string, source string, item string, value long")
    pairs = sources.select("lang", "sources", F.explode("sources.source").alias("source")).select(
        "lang", "source", F.explode("sources.source").alias("item"), F.lit(0).cast("long").alias("value"))
    return parts.union(pairs).where("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least_docs: int = 30, ranks: int = 50) -> DataFrame:
    """Rank how each source differs: lang, source, part, item, value (billionths) and rank.

    Part ``pair`` has the distance to each other source of the language, largest first.
    Part ``term`` has the ``ranks`` terms whose share exceeds that in the language most.
    Terms in fewer than ``least_docs`` documents of a language are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counted = (count_terms(docs).groupBy("lang", "term")
               .agg(F.sum("n").alias("n_lang"), F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
               .where(F.col("term").isNull() | (F.col("n_docs") >= least_docs)).checkpoint())
    kept = counted.where("term is not null").select("lang", "term", "n_lang", "counts")
    by_source = kept.select("lang", "term", "n_lang", F.inline("counts"))

    langs = kept.groupBy("lang").agg((F.count("*") * SMOOTHING).alias("added"), F.sum("n_lang").alias("n_all"))
    groups = (counted.where("term is null").select("lang", F.explode("counts.source").alias("source"))
              .join(by_source.groupBy("lang", "source").agg(F.sum("n").alias("n_group")), ["lang", "source"], "left")
              .join(langs, "lang", "left")
              .select("lang", "source", (F.coalesce("n_group", F.lit(0)) + F.coalesce("added", F.lit(0))).alias("total"),
                      (F.col("n_all") + F.col("added")).alias("total_lang")).checkpoint())
    sources = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"))

    merged = keep_skybands(keep_skybands(by_source.where("n > 0"), ranks).repartition("lang", "source"), ranks)
    excess = share(F.col("n"), F.col("total")) - share(F.col("n_lang"), F.col("total_lang"))
    telling = merged.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), excess.alias("value")).where("value > 0")

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = distances(kept, sources).withColumn("rank", place)
    terms = telling.withColumn("rank", place).where(F.col("rank") <= ranks)
    return (pairs.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))
