"""Benchmark questions and answers found in training documents.

Every run of WINDOW words of a benchmark item is a pattern of one Aho-Corasick
automaton, and each document is scanned once, however many patterns there are.
Items and documents are compared by their words alone: runs of letters, digits
and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.components import cut_lineage
from starload.llm.hashing import PUNCTUATION

WINDOW = 10
#: One automaton holds the windows of items with at most about this many characters; a
#: larger benchmark is scanned for in several passes.
MOST_CHARACTERS = 500_000
_PLAIN = bytes(0x20 if blank else i + 32 * (0x41 <= i <= 0x5A) for i, blank in enumerate(PUNCTUATION))


def normal_words(text: str | None) -> list[bytes]:
    """The words of a text, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()


def build_automaton(items: list[tuple[str, str]], window: int) -> ahocorasick.Automaton:
    """Automaton of all windows of (id, text) items; each leads to its word count and its items' ids."""
    found: dict[bytes, tuple[int, set[str]]] = {}
    for name, text in items:
        words = normal_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i : i + window]
            found.setdefault(b" %b " % b" ".join(part), (len(part), set()))[1].add(name)
    automaton = ahocorasick.Automaton()
    for pattern, (length, names) in found.items():
        automaton.add_word(pattern.decode("utf-8", "surrogatepass"), (length, sorted(names)))
    if found:
        automaton.make_automaton()
    return automaton


def _word_places(text: str) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one character of each word."""
    codes = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    inside = np.zeros(len(codes) + 2, dtype=np.int8)
    inside[1:-1] = ~PUNCTUATION[codes]
    edges, place = np.diff(inside), np.concatenate([[0], np.cumsum((codes & 0xC0) != 0x80)])
    return place[np.flatnonzero(edges == 1)], place[np.flatnonzero(edges == -1)]


def find_in_text(text: str | None, automaton: ahocorasick.Automaton, before: list[dict] | None = None) -> tuple[int, list[dict]]:
    """Number of words of a text, and its stretches of hit words.

    A stretch has ``word`` (place of its first word), ``n_words``, ``start``
    and ``end`` (characters of the original text, end exclusive) and ``items``
    (ids of the items found in it). Overlapping hits are one stretch;
    ``before`` holds stretches already known.
    """
    words = normal_words(text)
    plain = " " + b" ".join(words).decode("utf-8", "surrogatepass") + " "
    hits = [(x["word"], x["word"] + x["n_words"], set(x["items"])) for x in before or ()]
    blanks = None
    for last, (length, names) in automaton.iter(plain) if words and len(automaton) else ():
        if blanks is None:
            blanks = np.flatnonzero(np.frombuffer(plain.encode("utf-32-le", "surrogatepass"), dtype=np.uint32) == 0x20)
        end = int(np.searchsorted(blanks, last))
        hits.append((end - length, end, set(names)))
    if not hits:
        return len(words), []
    stretches: list[list] = []
    for begin, end, names in sorted(hits, key=lambda x: x[:2]):
        if stretches and begin < stretches[-1][1]:
            stretches[-1][1] = max(end, stretches[-1][1])
            stretches[-1][2] |= names
        else:
            stretches.append([begin, end, names])
    starts, ends = _word_places(text)
    return len(words), [{"word": b, "n_words": e - b, "start": int(starts[b]), "end": int(ends[e - 1]), "items": sorted(names)}
                        for b, e, names in stretches]


_HITS = "array<struct<word: long, n_words: long, start: long, end: long, items: array<string>>>"
_FOUND = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct(
    [("word", pa.int64()), ("n_words", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("items", pa.list_(pa.string()))])))])


def _scan(docs: DataFrame, items: list[tuple[str, str]], window: int) -> DataFrame:
    """Add the hits of these items to ``hits``, and set ``n_words``."""
    shared = docs.sparkSession.sparkContext.broadcast(build_automaton(items, window))

    @F.arrow_udf(f"struct<n_words: long, hits: {_HITS}>")
    def find(texts: pa.Array, before: pa.Array) -> pa.Array:
        found = (find_in_text(x.as_py(), shared.value, y.as_py()) for x, y in zip(texts, before))
        return pa.array([{"n_words": n, "hits": hits} for n, hits in found], _FOUND)

    return docs.withColumn("_found", find("text", "hits")).withColumns({"n_words": F.col("_found.n_words"), "hits": F.col("_found.hits")}).drop("_found")


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words`` and ``hits``; columns of these names are replaced.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window``
    consecutive words of an item, or all words of a shorter item, and every
    document word inside an occurrence of a window is hit. ``hits`` has the
    stretches of hit words as ``find_in_text`` describes them, with item ids as
    strings. Null and blank texts have no words and no hits; items without an
    id or without words are passed over, and repeated items count once.
    """
    docs = docs.withColumns({"n_words": F.lit(0).cast("long"), "hits": F.array().cast(_HITS)})
    items, size = [], 0
    for name, text in benchmark.where("item_id is not null").select(F.col("item_id").cast("string"), "text").toLocalIterator():
        items.append((name, text))
        size += len(text or "")
        if size > MOST_CHARACTERS:
            docs, items, size = cut_lineage(_scan(docs, items, window)), [], 0
    return _scan(docs, items, window)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without those that hold any window of a benchmark item."""
    rows = docs.select("text", F.struct("*").alias("_row"))
    return find_benchmark_items(rows, benchmark, window).where(F.size("hits") == 0).select("_row.*")
