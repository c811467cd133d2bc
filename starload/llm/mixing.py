"""Mixing sources to target weights.

Small sources are worth repeating and large ones crowd them out, so each
source's share of tokens is raised to an exponent between 0 (all sources
equal) and 1 (as they are). The exponent is narrowed down until the mixture
has a wanted entropy, or as low as it can be without repeating any source too
often. A token budget is then spent by these weights: a source is passed through
as many times as its part allows, each time in a new order of its blocks, and
the last pass ends where the part is used up.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.components import cut_lineage

#: Exponents tried in one pass over the sources; each pass narrows the range by so many times, plus one.
TRIED, PASSES = 15, 9
#: Plans for more sources than this aren't sent to every executor; the join then shuffles.
MOST_SENT = 100_000
#: Orders of a pass are random numbers below this.
SPAN = 2**53


def source_sizes(docs: DataFrame) -> DataFrame:
    """``source``, ``tokens`` and ``docs`` of each source, from ``source`` and ``tokens`` of each document."""
    return docs.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs")).where("tokens > 0")


def find_exponent(sizes: DataFrame, entropy: float | None = None, repeats: float | None = None) -> float:
    """The exponent that gives the mixture a target.

    ``entropy`` is a share of the largest possible entropy, from 0 to 1;
    ``repeats`` is how often a budget as large as the corpus may pass through
    any source. With both, the larger exponent counts, which repeats less. Targets out of reach give 0 or 1.
    """
    total, count, least = sizes.agg(F.sum("tokens"), F.count("*"), F.min("tokens")).first()
    if not total or count < 2:
        return 1.0
    share = F.col("tokens") / F.lit(float(total))

    def search(too_flat) -> float:
        low, high = 0.0, 1.0
        for _ in range(PASSES):
            tried = [low + (high - low) * i / (TRIED + 1) for i in range(TRIED + 2)]
            sums = sizes.agg(*[F.sum(F.pow(share, F.lit(a))) for a in tried], *[F.sum(F.pow(share, F.lit(a)) * F.log(share)) for a in tried]).first()
            flat = [too_flat(a, sums[i], sums[len(tried) + i]) for i, a in enumerate(tried)]
            last = max((i for i, x in enumerate(flat[:-1]) if x), default=-1)
            if last < 0:
                return low
            low, high = tried[last], tried[last + 1]
        return high

    found = []
    if entropy is not None:
        # the entropy of weights p ** a / s is log s - a * sum(p ** a * log p) / s
        found.append(search(lambda a, s, t: log(s) - a * t / s > entropy * log(count)))
    if repeats is not None:
        found.append(search(lambda a, s, t: (least / total) ** (a - 1) / s > repeats))
    return max(found, default=1.0)


def _order(copy: Column, seed: int) -> Column:
    """A document's random place in one pass through its source."""
    return F.pmod(F.xxhash64("_key", copy, F.lit(seed)), F.lit(SPAN))


def mix_sources(docs: DataFrame, entropy: float | None = 0.9, repeats: float | None = None, budget: int | None = None, seed: int = 1) -> DataFrame:
    """``docs``, drawn so that each source has its weight in tokens.

    ``docs`` has ``doc_id``, ``text`` and ``source``. A document has as many
    tokens as words. Returns all its columns and ``copy`` (0 for the first
    pass through the source), ``weight`` (of the source) and ``place``: sorted
    by ``place``, from 0 to 1, every stretch of the result has the sources in
    their weights. The default ``budget`` is the tokens of ``docs``.

    Each source gets its part of the budget but for less than one document. A
    null source is a source of its own; documents without words are left out,
    and rows that repeat a doc_id and a text are drawn together. Columns named
    like the added ones are replaced.
    """
    kept = [c for c in docs.columns if c not in ("copy", "weight", "place")]
    named = docs.select(F.struct(*kept).alias("_row"), F.coalesce("source", F.lit("")).alias("source"), F.col("source").isNull().alias("unnamed"),
                        F.xxhash64("doc_id", F.length("text")).alias("_key"), F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("tokens"))
    named = named.where("tokens > 0").withColumn("source", F.struct("source", "unnamed")).drop("unnamed")
    slim = cut_lineage(named.select("source", "_key", "tokens"))
    sizes = cut_lineage(source_sizes(slim))
    exponent = find_exponent(sizes, entropy, repeats)
    total, count = sizes.agg(F.coalesce(F.sum("tokens"), F.lit(1)), F.count("*")).first()
    at_hand = F.broadcast if count <= MOST_SENT else lambda plan: plan
    raised = F.pow(F.col("tokens") / float(total), F.lit(exponent))
    norm = sizes.agg(F.sum(raised)).first()[0] or 1.0
    plan = (sizes.withColumn("weight", raised / norm).withColumn("part", F.round(F.col("weight") * (budget or total)).cast("long"))
            .withColumn("passes", F.floor(F.col("part") / F.col("tokens"))).withColumn("rest", F.col("part") - F.col("passes") * F.col("tokens"))
            # about the square root of the documents, so that neither the blocks nor one block's documents are many
            .withColumn("blocks", F.ceil(F.sqrt("docs"))).select("source", "weight", "passes", "rest", "blocks"))

    # the last pass ends in one block of each source: find it, then the place in it
    last = slim.join(at_hand(plan), "source").withColumn("order", _order(F.col("passes"), seed))
    last = last.withColumn("block", F.floor(F.col("order") / SPAN * F.col("blocks")))
    filled = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ends = (last.groupBy("source", "block", "rest").agg(F.sum("tokens").alias("size")).withColumn("before", F.coalesce(F.sum("size").over(filled), F.lit(0)))
            .where("before <= rest and rest < before + size").select("source", "block", "before"))
    within = Window.partitionBy("source").orderBy("order")
    stops = (last.join(at_hand(ends), ["source", "block"]).withColumn("used", F.col("before") + F.sum("tokens").over(within))
             .groupBy("source").agg(F.min(F.when(F.col("used") > F.col("rest"), F.col("order"))).alias("stop")))
    plan = cut_lineage(plan.join(stops, "source", "left").withColumn("stop", F.coalesce("stop", F.lit(0))))

    drawn = named.drop("tokens").join(at_hand(plan), "source")
    in_last = _order(F.col("passes"), seed) < F.col("stop")
    copies = F.sequence(F.lit(0).cast("long"), F.col("passes") - F.when(in_last, 0).otherwise(1))
    drawn = drawn.where((F.col("passes") > 0) | in_last).withColumn("copy", F.explode(copies))
    length = F.col("passes") + F.col("stop") / SPAN
    place = (F.col("copy") + _order(F.col("copy"), seed) / SPAN) / length
    return drawn.select("_row.*", "copy", "weight", place.alias("place"))
