"""Fill-in-the-middle texts against a plain version in Python. All texts are made up."""

from __future__ import annotations

import hashlib
import re

from starload.llm import fill_in_middle as fim

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    text = text or ""
    units = UNITS.findall(text)
    n = len(units)
    draw = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(draw[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 50:
        return doc_id, n, "plain", None, None, text, text
    i, j = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, i), (i, j), (j, n)))
    if h[3] % 100 < 80:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_rows():
    texts = [None, "", " ", "\n\t ", "one", " one two\n", "a  b\x00c ñ 漢字 \U0001f600  x", "marks <P> inside", "word " * 30_000,
             "x" * 100_000, "ends with space ", "\x1c odd\x85 spaces here"]
    rows = [(i, texts[i % len(texts)], "kept") for i in range(240)]
    return rows + [(None, "no id", "kept"), (None, None, None), (7, "again " * 9000, "kept"), (7, "again " * 9000, "kept")]


def test_outputs_and_restored_texts_equal_a_plain_version(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3)
    wanted = [expected(doc_id, text) for doc_id, text, _ in rows]
    assert {w[2] for w in wanted} == {"plain", "psm", "spm"}
    found = [tuple(r) for r in fim.round_trip(docs).collect()]
    assert sorted(found, key=str) == sorted(((*w[:5], sha(w[5]), sha(w[6])) for w in wanted), key=str)
    texts = [(r.doc_id, r.form, r.text) for r in fim.fill_in_middle(docs).collect()]
    assert sorted(texts, key=str) == sorted(((w[0], w[2], w[5]) for w in wanted), key=str)


def test_an_empty_table_and_text_ids(spark):
    assert fim.round_trip(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
    found = fim.round_trip(spark.createDataFrame([("a", "b c")], "doc_id string, text string"), percent=100).first()
    assert found.doc_id == "a" and found.form != "plain" and found.restored_sha256 == sha("b c")
