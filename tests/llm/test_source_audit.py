"""Differences between sources against a plain version in Python. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from starload.llm import source_audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
FIELDS = "text string, lang string, source string, rank string"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def expected(rows, least_docs, ranks):
    counts, n_docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, _ in rows:
        terms = TERM.findall(lower(text or ""))
        counts[lang or "", source or ""].update(terms)
        n_docs[lang or ""].update(set(terms))
    kept = {lang: [t for t, n in found.items() if n >= least_docs] for lang, found in n_docs.items()}

    def share(count, lang):
        total = sum(count[t] for t in kept[lang]) + 5 * len(kept[lang])
        return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept[lang]}

    p = {group: share(count, group[0]) for group, count in counts.items()}
    q = {lang: share(sum((c for g, c in counts.items() if g[0] == lang), Counter()), lang) for lang in kept}
    out = []
    for lang, source in counts:
        mine = p[lang, source]
        pairs = [(sum(abs(mine[t] - p[lang, other][t]) for t in kept[lang]), other) for l, other in counts if l == lang and other != source]
        terms = [(mine[t] - q[lang][t], t) for t in kept[lang] if counts[lang, source][t] and mine[t] > q[lang][t]]
        for part, found, most in (("pair", pairs, None), ("term", terms, ranks)):
            found.sort(key=lambda x: (-x[0], x[1].encode()))
            out += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(found[:most])]
    return out


def made_up_rows():
    draw = random.Random(5)
    vocabulary = [a + b for a in ["ab", "Ca", "ñu", "漢", "z", "E"] for b in "abcdefgh"]
    rows = [(None, "xx", "empty", "k"), ("", None, None, None), ("1 2 3", "yy", "a", "k"), ("only here", "yy", "b", "k")]
    for i in range(400):
        source = "hot" if i % 3 == 0 else f"s{i % 5}"
        words = [draw.choice(vocabulary[(i % 5) * 3 :]) for _ in range(draw.randrange(60))]
        rows.append((draw.choice([" ", "-", "\n"]).join(words), draw.choice(["xx", None, "zz"]), source, "k"))
    return rows


def test_reports_equal_a_plain_version(spark):
    rows = made_up_rows()
    found = source_audit.audit_sources(spark.createDataFrame(rows, FIELDS).repartition(5), least_docs=10, ranks=4).collect()
    assert sorted(map(tuple, found)) == sorted(expected(rows, 10, 4))


def test_an_empty_table(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], FIELDS)).isEmpty()


def test_the_skyband_keeps_all_that_fewer_than_k_dominate():
    draw = np.random.default_rng(2)
    for size in (0, 1, 700):
        n, n_lang = draw.integers(1, 20, (2, size))
        terms = np.array([b"%05d" % i for i in draw.permutation(size)], dtype=object)
        wanted = {i for i in range(size) if sum((n[j] >= n[i]) & (n_lang[j] <= n_lang[i]) & (terms[j] < terms[i]) for j in range(size)) < 3}
        assert set(source_audit.skyband(n, n_lang, terms, 3)) == wanted


def test_shares_of_huge_counts_are_exact():
    n, total = 10**14 + 3, 7 * 10**14 + 1
    assert source_audit.shares(np.array([n]), np.array([total]))[0] == 1 + 10**9 * (n + 5) // total
