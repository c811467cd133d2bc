"""Packed sequences hold every token once, and neighbours on the curve are alike. All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from starload.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_are_those_of_the_tokenizer():
    whole, encode = Tokenizer.from_file(TOKENIZER), packing.Encoder(TOKENIZER)
    # Then only one merge can make each token, and the faster library must find the same ones.
    vocabulary = whole.get_vocab(with_added_tokens=False)
    assert all([t.id for t in whole.model.tokenize(token)] == [i] for token, i in vocabulary.items() if token != "<|endoftext|>")
    draw = random.Random(4)
    bits = [" ", " ", "  ", "\n", " \n", "\t", "it's", "A", "b", "7", "...", "ñ", "漢字", "\U0001f600", " ", "\x85", "\x1c", "_", "<|endoftext|>", "word", "²", "\u0301", "\u200b", "\xa0", "Ⅷ", "'s"]
    texts = ["", " ", "x", *("".join(draw.choices(bits, k=draw.randrange(1, 40))) for _ in range(3000))]
    for text in [*texts, " \n" * 600_000 + "x", "a" * 600_000]:
        assert encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text[:100])


def test_the_curve_visits_every_cell_in_single_steps():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        points = np.stack(np.meshgrid(*[np.arange(2**bits)] * dimensions, indexing="ij"), -1).reshape(-1, dimensions)
        keys = packing.hilbert_keys(points, bits)
        assert sorted(keys) == list(range(len(points)))
        assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_every_token_lies_in_one_piece_and_sequences_are_full(spark):
    draw = random.Random(6)
    topics = [[f"{t}{i}" for i in range(30)] for t in ("sea", "iron", "tax")]
    rows = [(i, " ".join(draw.choices(topics[i % 3], k=draw.randrange(5, 200))), "x") for i in range(300)]
    rows += [(1000, None, "x"), (1001, "", None), (1002, "long text " * 40_000, "x"), (None, "no id", "x")] + [(1003, "a copy", "x")] * 200
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    packed = packing.pack(docs, TOKENIZER, length=256).checkpoint()
    pieces = packed.collect()

    place = 0
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert divmod(place, 256) == (p.sequence_id, p.offset) and 0 < p.length <= 256 - p.offset and len(p.ids) == 4 * p.length
        place += p.length
    full = {s.sequence_id: s.ids for s in packing.sequences(packed, 256).collect()}
    assert len(full) == -(-place // 256) and {len(ids) for ids in full.values()} == {1024}
    assert all(full[p.sequence_id][4 * p.offset :].startswith(p.ids) for p in pieces)

    whole = Tokenizer.from_file(TOKENIZER)
    for doc_id, text, _ in rows:
        if doc_id == 1003:
            continue
        mine = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in mine), "<u4").tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 0] and {p.doc_tokens for p in mine} == {len(ids)}
    copies = [p for p in pieces if p.doc_id == 1003]
    assert sum(p.length for p in copies) == 200 * copies[0].doc_tokens

    order = [p.doc_id % 3 for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)) if p.doc_id is not None and p.doc_id < 300 and p.start == 0]
    assert sum(a == b for a, b in zip(order, order[1:])) > 0.6 * len(order)


def test_an_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).isEmpty()
