"""Toxicity scores from confirmed toxic examples and unlabelled text.

Nobody confirms that a text is clean, so the classifiers learn from positive
examples and a sample of all documents, whose toxic share (the class prior) is
known. The non-negative risk estimator subtracts that share from the loss on
unlabelled text and never lets the rest fall below zero, which would be
overfitting. A text's features are the distinct words in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.hashing import PUNCTUATION, word_hashes

#: Words are told apart by so many bits of their hash.
BITS = 20
#: Scores are means over so many classifiers, each trained on a resample.
CLASSIFIERS = 3


def word_ids(text: str | None) -> np.ndarray:
    """The distinct words of a whole text, as numbers below 2 ** BITS."""
    return np.unique(word_hashes(text, PUNCTUATION)[0] >> np.uint64(64 - BITS)).astype(np.int32)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of each document's values, laid end to end."""
    total = np.concatenate([[0.0], np.cumsum(values)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def informative_words(positive: list[np.ndarray], unlabelled: list[np.ndarray], most: int = 4096, deviations: float = 4.0) -> np.ndarray:
    """Words in more toxic texts than chance explains, by standard deviations; at most ``most``, the clearest."""
    in_positive = np.bincount(np.concatenate(positive), minlength=2**BITS)
    usual = (np.bincount(np.concatenate(unlabelled), minlength=2**BITS) + 1) / (len(unlabelled) + 2)
    excess = (in_positive - len(positive) * usual) / np.sqrt(len(positive) * usual * (1 - usual))
    useful = np.flatnonzero((in_positive >= 5) & (excess > deviations))
    return np.sort(useful[np.argsort(-excess[useful], kind="stable")[:most]])


def fit_weights(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, seed: int = 0,
                steps: int = 300, rate: float = 0.1, decay: float = 0.03) -> np.ndarray:
    """Weights of all words, and last the bias, by descent on the non-negative risk."""
    words = informative_words(positive, unlabelled)
    column = np.full(2**BITS, -1)
    column[words] = np.arange(len(words))
    draw = np.random.default_rng(seed)

    def resample(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        kept = [c[c >= 0] for c in (column[texts[i]] for i in draw.integers(0, len(texts), len(texts)))]
        return np.concatenate(kept).astype(np.int64), np.array([len(c) for c in kept])

    (p_at, p_size), (u_at, u_size) = resample(positive), resample(unlabelled)
    chance = lambda z: 1 / (1 + np.exp(-np.clip(z, -50, 50)))
    w = np.zeros(len(words) + 1)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p, u = _sums(w[p_at], p_size) + w[-1], _sums(w[u_at], u_size) + w[-1]
        negative = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        slope_p, slope_u = -prior * chance(p) / len(p), chance(u) / len(u)
        if negative < 0:
            slope_p, slope_u = -slope_p, -slope_u
        else:
            slope_p = slope_p - prior * chance(-p) / len(p)
        slope = np.append(np.bincount(p_at, np.repeat(slope_p, p_size), len(words))
                          + np.bincount(u_at, np.repeat(slope_u, u_size), len(words)), slope_p.sum() + slope_u.sum())
        slope[:-1] += decay / len(positive) * w[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    out = np.zeros(2**BITS + 1, dtype=np.float32)
    out[words], out[-1] = w[:-1], w[-1]
    return out


def _word_ids(texts: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [word_ids(x.as_py()).tobytes() for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(ids, pa.binary())], ["toxic", "words"])

    return texts.select("toxic", "text").mapInArrow(rows, "toxic boolean, words binary")


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> np.ndarray | None:
    """Train on ``labels`` (``doc_id``, ``toxic``) and the texts of ``docs``.

    About ``sample`` confirmed toxic documents, chosen by a hash of doc_id, and
    as many of all documents are used, or all there are. Null labels are left
    out. Returns one row of word weights for each classifier, or None if no
    toxic document is known.
    """
    marked = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    counts = marked.agg(F.count("*"), F.count_if("toxic")).first()
    total = docs.count()
    if not counts[1] or not total:
        return None

    def drawn(of: int, seed: int) -> F.Column:
        return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**30)) < int(min(1.0, sample / of) * 2**30)

    positive = marked.where("toxic").where(drawn(counts[1], 1)).select("doc_id")
    known = docs.select("doc_id", "text").join(F.broadcast(positive), "doc_id").withColumn("toxic", F.lit(True))
    others = docs.select("doc_id", "text").where(drawn(total, 2)).withColumn("toxic", F.lit(False))
    table = _word_ids(known.unionByName(others)).toArrow().to_pydict()
    texts = {True: [], False: []}
    for toxic, words in zip(table["toxic"], table["words"]):
        texts[toxic].append(np.frombuffer(words, dtype=np.int32))
    if not texts[True] or not texts[False]:
        return None
    prior = counts[1] / counts[0]
    return np.stack([fit_weights(texts[True], texts[False], prior, seed) for seed in range(CLASSIFIERS)])


def score_toxicity(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1; a column of that name is replaced.

    Null and empty texts get the score of a text without known words. Without
    weights every score is 0.
    """
    if weights is None:
        return docs.withColumn("toxicity", F.lit(0.0))
    model = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(texts):
        def one(text: str | None) -> float:
            z = model.value[:, word_ids(text)].sum(axis=1, dtype=np.float64) + model.value[:, -1]
            return float((1 / (1 + np.exp(-np.clip(z, -50, 50)))).mean())
        return texts.map(one, na_action=None)

    return docs.withColumn("toxicity", score("text"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more."""
    scored = score_toxicity(docs.withColumn("_row", F.struct("*")).select("text", "_row"), learn_toxicity(docs, labels))
    return scored.where(F.col("toxicity") < threshold).select("_row.*")
