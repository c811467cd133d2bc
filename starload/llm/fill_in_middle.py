"""Fill-in-the-middle texts: some documents are rewritten so that a model learns to complete a gap.

A document's words, each with the white space before it, are its units. Two cuts
chosen by a hash of its doc_id split them into prefix, middle and suffix, and the
three are written in another order behind the marks ``<P>``, ``<S>`` and ``<M>``.
The form tells the order: ``psm``, ``spm``, or ``plain`` for texts left as they are.

Texts travel as pieces of whole units, keyed by document and place in the output.
One shuffle brings a document's pieces together in order (the DataFrame form of
``repartitionAndSortWithinPartitions``), so that whatever reads them needs one piece
at a time, however long the text is. To restore the texts, the pieces are sorted
again where they lie, by the places that the marks give them.

A null text counts as empty, and empty texts are plain. A null doc_id is hashed as
empty text. Repeated rows are documents of their own. An empty table gives no rows,
and columns other than doc_id and text play no part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starload.llm.hashing import WHITE_SPACE

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# Each form's sections in the order of the output; a section's number is its place in the original text.
ORDERS = {"psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)), "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1))}
SECTIONS = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
PIECE_UNITS = 4096
BATCH_BYTES = 8 << 20
# Most pieces that one section can have; a restored place is section * this + number of the piece.
MOST_PIECES = 1 << 40


def unit_ends(text: bytes) -> np.ndarray:
    """Where each unit ends: a word with the white space before it, or white space at the end."""
    if not text:
        return np.empty(0, dtype=np.int64)
    inside = ~WHITE_SPACE[np.frombuffer(text, dtype=np.uint8)]
    return np.append(np.flatnonzero(inside[:-1] & ~inside[1:]) + 1, len(text))


def choose(doc_id: str, text: bytes, n: int, seed: int, percent: int, spm_percent: int) -> tuple[str, int, int]:
    """The form, and the numbers of units before the middle and before the suffix."""
    draw = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    a, b, c, d = (int(draw[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or c % 100 >= percent or any(mark in text for mark in SECTIONS):
        return "plain", n, n
    first, last = sorted((a % (n + 1), b % (n + 1)))
    return "spm" if d % 100 < spm_percent else "psm", first, last


def cut(text: bytes, ends: np.ndarray, form: str, first: int, last: int) -> Iterator[bytes]:
    """The output's pieces in order; each section starts a new piece with its mark."""
    limits = [0, first, last, len(ends)]
    sections = [(mark, limits[i], limits[i + 1]) for mark, i in ORDERS[form]] if form in ORDERS else [(b"", 0, len(ends))]
    for mark, low, high in sections:
        for unit in range(low, max(high, low + 1), PIECE_UNITS):
            start, end = (int(ends[u - 1]) if u else 0 for u in (unit, min(unit + PIECE_UNITS, high)))
            yield mark + text[start:end]
            mark = b""


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches of the rows, whose last value is a text that counts towards a batch's size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or b"") + 100
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def run(df: DataFrame, step: Callable[[Iterator[tuple]], Iterator[tuple]], fields: str, doc_id: T.DataType) -> DataFrame:
    """Apply ``step`` to each partition's rows as a stream; ``fields`` follow the doc_id in its results."""
    schema = T.StructType([T.StructField("doc_id", doc_id), *T.StructType.fromDDL(fields).fields])
    arrow = to_arrow_schema(schema)
    return df.mapInArrow(lambda batches: in_batches(step(each_row(batches)), arrow), schema)


def output_pieces(docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """The pieces of all output texts; those of one document lie together, in order.

    ``percent`` of the documents are rewritten, and ``spm_percent`` of these begin with the suffix.
    """
    def cut_all(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, name, row, text in rows:
            ends = unit_ends(text)
            form, first, last = choose(name, text, len(ends), seed, percent, spm_percent)
            chars = (None, None)
            if form != "plain":
                at = [int(ends[u - 1]) if u else 0 for u in (first, last)]
                chars = len(text[: at[0]].decode()), len(text[at[0] : at[1]].decode())
            for place, piece in enumerate(cut(text, ends, form, first, last)):
                yield doc_id, row, place, len(ends), form, *chars, piece

    texts = docs.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.monotonically_increasing_id(),
        F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    pieces = run(texts, cut_all, "row long, place long, n long, form string, prefix_chars long, middle_chars long, piece binary",
                 docs.schema["doc_id"].dataType)
    return pieces.repartition("row").sortWithinPartitions("row", "place")


def fill_in_middle(docs: DataFrame, **options: int) -> DataFrame:
    """The documents' output texts with their forms; options as for :func:`output_pieces`."""
    def join(rows: Iterator[tuple]) -> Iterator[tuple]:
        last, held = None, []
        for doc_id, row, form, piece in rows:
            if held and row != last[0]:
                yield last[1], last[2], b"".join(held)
                held = []
            last = row, doc_id, form
            held.append(piece)
        if held:
            yield last[1], last[2], b"".join(held)

    pieces = output_pieces(docs, **options)
    texts = run(pieces.select("doc_id", "row", "form", "piece"), join, "form string, text binary", docs.schema["doc_id"].dataType)
    return texts.withColumn("text", F.col("text").cast("string"))


def round_trip(docs: DataFrame, **options: int) -> DataFrame:
    """Digests of each output text and of the text restored from it, to prove that nothing is lost.

    Also gives the number of units ``n``, the form and the code points of prefix and middle.
    """
    def digest_output(rows: Iterator[tuple]) -> Iterator[tuple]:
        """Pass the pieces on with their restored places; a document's facts go first, at place -1."""
        last, found = None, None
        for doc_id, row, n, form, prefix_chars, middle_chars, piece in rows:
            if row != last:
                if found:
                    yield *facts, found.hexdigest(), None
                last, found, place = row, hashlib.sha256(), 0
                facts = doc_id, row, -1, n, form, prefix_chars, middle_chars
            found.update(piece)
            if form != "plain" and piece[:3] in SECTIONS:
                place = SECTIONS[piece[:3]] * MOST_PIECES
                piece = piece[3:]
            yield None, row, place, None, None, None, None, None, piece
            place += 1
        if found:
            yield *facts, found.hexdigest(), None

    def digest_restored(rows: Iterator[tuple]) -> Iterator[tuple]:
        facts = None
        for doc_id, place, n, form, prefix_chars, middle_chars, output, piece in rows:
            if place < 0:
                if facts:
                    yield *facts, found.hexdigest()
                facts, found = (doc_id, n, form, prefix_chars, middle_chars, output), hashlib.sha256()
            else:
                found.update(piece)
        if facts:
            yield *facts, found.hexdigest()

    id_type = docs.schema["doc_id"].dataType
    result = "n long, form string, prefix_chars long, middle_chars long, output_sha256 string"
    pieces = output_pieces(docs, **options).drop("place")
    moved = run(pieces, digest_output, f"row long, place long, {result}, piece binary", id_type)
    resorted = moved.sortWithinPartitions("row", "place").drop("row")
    return run(resorted, digest_restored, f"{result}, restored_sha256 string", id_type)
