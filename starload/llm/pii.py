"""Personal data in texts: rules for the plain forms, boosted trees for the rest.

E-mail addresses, IP addresses, card numbers and phone numbers in their plain
forms are found by patterns and checks. More generous patterns then propose
candidates, such as phone numbers without a plus sign or spelled-out e-mail
addresses. Gradient-boosted trees judge them by their format and the words
before them; they learn from candidates of the corpus. Those in plain form are
the known positives; those that fail a check, or are bare digits that no word
before them explains, are the negatives. Others can be either and aren't learnt
from, however common they are. For each kind, candidates above the lowest score
that keeps enough precision on documents not trained on are added.

A candidate is described by a few small numbers, so that the corpus shrinks to
a table of counts whose size doesn't depend on it, and the judgement becomes a
list of accepted descriptions that is looked up while texts are read once more.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.components import cut_lineage

KINDS = ("email", "ip", "card", "phone")
# Possessive quantifiers and the look-behinds only spare the matcher hopeless attempts.
PLAIN = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Forms that can hold personal data without being plain: (at) and (dot) spelled out, other separators, no plus sign.
_DOT, _AT = r"(?:\.|\[\.\]| ?[(\[](?:dot|DOT)[)\]] ?)", r"(?:@| ?[(\[](?:at|AT)[)\]] ?)"
GENEROUS = {
    "email": rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{{1,64}}+{_AT}[A-Za-z0-9-]{{1,63}}+(?:{_DOT}[A-Za-z0-9-]{{1,63}}+){{1,8}}+",
    "ip": rf"(?<![0-9.])[0-9]{{1,3}}+(?:{_DOT}[0-9]{{1,3}}+){{3}}+(?![0-9]|\.[0-9])",
    "card": r"(?<![0-9A-Za-z])[0-9]{4}(?:[ ./-]{0,2}[0-9]{3,6}){2,4}(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z+])(?:\+[0-9]{1,3}+[ .-]?+)?+(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9A-Za-z])",
}
#: Words that announce personal data, in English, German, French and Spanish. Those of the first group may have any ending.
CUES = (r"(?iu)(?<!\pL)(?:(?:e-?mail|contact|kontakt|phone|telephon|telefon|t[eé]l[eé]phon|tel[eé]fon|credit|kredit|schreib|[eé]cri[rv]|escr[ií]b|anruf|appel|llam)\pL*"
        r"|mail|write|courriel|correo|ip|host|server|serveur|servidor|card|visa|karte|carte|tarjeta|pay|tel|t[eé]l|call|mobile|m[oó]vil|handy|portable|fax)(?!\pL)")
#: Running sums over the matches of one text are made in blocks of so many.
BLOCK = 64
#: What describes a candidate, and how many values each has.
FEATURES = {"kind_no": 4, "digits": 21, "separators": 6, "sound": 2, "cue": 2}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is named there."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of the whole numbers, their sum or maximum up to it, as ``combine`` says.

    Appending to a list copies it, so blocks are worked on first, then what they
    add up to: time hardly grows faster than the list.
    """
    none = F.array().cast("array<bigint>")

    def one_by_one(numbers: Column) -> Column:
        return F.aggregate(numbers, none, lambda done, x: F.concat(done, F.array(combine(F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)), x))))

    def in_blocks(v: Column) -> Column:
        count = F.ceil(F.size(v) / BLOCK).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), count), lambda i: one_by_one(F.slice(v, (i - 1) * BLOCK + 1, F.lit(BLOCK))))
        return F.when(F.size(v) == 0, none).otherwise(_with(blocks, joined))

    def joined(blocks: Column) -> Column:
        ends = F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), lambda x: F.element_at(x, -1))
        before = one_by_one(F.concat(F.array(F.lit(0).cast("bigint")), ends))
        return F.flatten(F.zip_with(blocks, before, lambda xs, start: F.transform(xs, lambda x: combine(start, x))))

    return _with(values, in_blocks)


def _found(text: Column, pattern: str) -> Column:
    """All matches: ``start``, ``end``, the matched ``text`` and the characters ``before`` it."""
    pairs = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1), lambda m, gap: F.struct(m.alias("m"), gap.alias("gap")))

    def place(pairs: Column) -> Column:
        ends = _running(F.transform(pairs, lambda x: (F.length(x["gap"]) + F.length(x["m"])).cast("bigint")), operator.add)
        return F.zip_with(pairs, ends, lambda x, end: F.struct(
            (end - F.length(x["m"])).alias("start"), end.alias("end"), x["m"].alias("text"), F.substring(x["gap"], -24, 24).alias("before")))

    matches = _with(F.filter(pairs, lambda x: x["m"].isNotNull()), place)
    return F.when(text.rlike(pattern), matches).otherwise(F.array().cast("array<struct<start: long, end: long, text: string, before: string>>"))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(text: Column) -> Column:
    """Whether the last digit of a card number fits the others."""
    digits = F.reverse(_digits(text))
    values = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(
        F.when(i % 2 == 0, F.lit("0246813579")).otherwise("0123456789"), F.substring(digits, i, F.lit(1)).cast("int") + 1, F.lit(1)).cast("int"))
    return F.aggregate(values, F.lit(0), lambda total, x: total + x) % 10 == 0


def _sound(kind: str, text: Column) -> Column:
    """Whether the numbers in a match can be what they seem to be."""
    count = F.length(_digits(text))
    if kind == "ip":
        parts = F.transform(F.split(text, "[^0-9]+"), lambda part: F.regexp_replace(part, "^0+", ""))
        return F.forall(parts, lambda part: (F.length(part) < 3) | ((F.length(part) == 3) & (part <= "255")))
    if kind == "card":
        return count.between(12, 19) & _luhn(text)
    return count.between(9, 15) if kind == "phone" else F.lit(True)


def _candidates(text: Column, kind: str) -> Column:
    """Generous matches with their description, and whether they are in plain form."""
    def describe(x: Column) -> Column:
        # a plus sign or a spelled-out mark is what tells plain forms from others, so it isn't described
        shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(x["text"], r"^\+[0-9]{1,3}[ .-]?", ""), _AT, "@"), _DOT, ".")
        sound = _sound(kind, x["text"]) if kind != "phone" else F.lit(True)
        plain = x["text"].rlike("^(?:" + PLAIN[kind].replace(r"\G", "^") + r")\z") & _sound(kind, x["text"])
        return F.struct(
            x["start"].alias("start"), x["end"].alias("end"), plain.alias("plain"), F.lit(KINDS.index(kind)).alias("kind_no"),
            F.least(F.length(_digits(shape)), F.lit(20)).alias("digits"), F.least(F.length(F.regexp_replace(shape, "[A-Za-z0-9]", "")), F.lit(5)).alias("separators"),
            sound.cast("int").alias("sound"), x["before"].rlike(CUES).cast("int").alias("cue"))

    return F.transform(_found(text, GENEROUS[kind]), describe)


def _code(x: Column) -> Column:
    """One number for a description."""
    return reduce(lambda code, name: code * FEATURES[name] + x[name], FEATURES, F.lit(0))


def learn_descriptions(docs: DataFrame, precision: float = 0.9, rounds: int = 10) -> list[int]:
    """Codes of the descriptions whose candidates are to be redacted.

    Every candidate of ``docs`` is counted, under one of 2,016 descriptions at
    most. A hash of the text deals documents to training and calibration.
    Without candidates in plain form nothing is accepted; without negatives,
    the descriptions of those in plain form are.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select((F.pmod(F.xxhash64("text"), F.lit(2)) == 0).alias("trains"), F.explode(F.concat(*[_candidates(text, kind) for kind in KINDS])).alias("x"))
    found = found.select("trains", "x.*").withColumn("wrong", F.expr("not plain and (sound = 0 or (cue = 0 and separators = 0))"))
    counts = cut_lineage(found.groupBy(*FEATURES).agg(
        F.count_if(F.expr("trains and plain")).alias("learnt"), F.count_if(F.expr("trains and wrong")).alias("learnt_wrong"),
        F.count_if(F.expr("not trains and plain")).alias("seen"), F.count_if(F.expr("not trains and (plain or wrong)")).alias("seen_all")).coalesce(1))
    cells = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(counts)
    examples = cells.select("features", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("learnt").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), F.col("learnt_wrong").cast("double").alias("weight")))).alias("x")).select("features", "x.*").where("weight > 0")
    labels = {row[0] for row in examples.select("label").distinct().collect()}
    if 1.0 not in labels:
        return []
    if 0.0 in labels:
        trees = GBTClassifier(labelCol="label", weightCol="weight", maxIter=rounds, maxDepth=4, stepSize=0.3, seed=1).fit(examples)
        scored = trees.transform(cells).withColumn("score", vector_to_array("probability")[1])
    else:
        scored = cells.withColumn("score", F.expr("double(learnt + seen > 0)"))
    down = Window.partitionBy("kind_no").orderBy(F.desc("score"))
    reached = scored.withColumn("share", F.try_divide(F.sum("seen").over(down), F.sum("seen_all").over(down)))
    threshold = F.min(F.when((F.col("share") >= precision) & (F.col("seen") > 0), F.col("score"))).over(Window.partitionBy("kind_no"))
    accepted = reached.withColumn("threshold", threshold).where("score >= threshold")
    return [row[0] for row in accepted.select(_code(F.struct(*FEATURES))).collect()]


def _plain(text: Column, kind: str) -> Column:
    """Matches in plain form that pass the kind's check."""
    return F.filter(_found(text, PLAIN[kind]), lambda x: _sound(kind, x["text"]))


def of_kind(spans: str, kind: str) -> Column:
    """Those spans of a column that are of one kind."""
    return F.filter(spans, lambda x: x["kind"] == kind)


def _numbered(spans: Column, no: int) -> Column:
    return F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.lit(no).alias("no"), x["end"].alias("end")))


def _in_order(numbered: Column) -> Column:
    """Spans with the number of their kind, by start, then kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.transform(F.array_sort(numbered), lambda x: F.struct(F.get(names, x["no"]).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))


def _apart(candidates: Column, spans: Column) -> Column:
    """The candidates that overlap none of the spans, with the number of their kind."""
    # A span overlaps a candidate if it starts before the candidate's end and reaches beyond its start.
    events = F.array_sort(F.concat(
        F.transform(candidates, lambda x: F.struct(x["end"].alias("at"), F.lit(0).cast("bigint").alias("reach"), x["start"].alias("start"), x["kind_no"].alias("no"))),
        F.transform(spans, lambda x: F.struct(x["start"].alias("at"), x["end"].alias("reach"), F.lit(None).cast("bigint").alias("start"), F.lit(None).cast("int").alias("no")))))

    def free(events: Column) -> Column:
        reached = _running(F.transform(events, lambda x: x["reach"]), F.greatest)
        marked = F.zip_with(events, reached, lambda x, reach: F.when(reach <= x["start"], F.struct(x["start"].alias("start"), x["no"].alias("no"), x["at"].alias("end"))))
        return F.filter(marked, lambda x: x.isNotNull())

    return _with(events, free)


def find_personal_data(docs: DataFrame, accepted: list[int]) -> DataFrame:
    """``docs`` with ``plain_spans`` and ``spans``; columns of these names are replaced.

    Both are lists of ``kind``, ``start`` and ``end`` (characters from 0, end
    exclusive), by start, then kind. ``plain_spans`` has the plain forms;
    spans of different kinds may overlap. ``spans`` also has the candidates
    whose description is ``accepted``, unless they overlap a plain form. Null
    and empty texts have no spans.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.withColumn("plain_spans", _in_order(F.concat(*[_numbered(_plain(text, kind), no) for no, kind in enumerate(KINDS)])))
    if not accepted:
        return docs.withColumn("spans", F.col("plain_spans"))

    codes = F.array(*map(F.lit, accepted))
    candidates = F.concat(*[F.filter(_candidates(text, kind), lambda x: F.array_contains(codes, _code(x))) for kind in KINDS])
    known = F.concat(*[_numbered(of_kind("plain_spans", kind), no) for no, kind in enumerate(KINDS)])
    return docs.withColumn("spans", _with(candidates, lambda found: F.when(F.size(found) == 0, F.col("plain_spans"))
                                          .otherwise(_in_order(F.concat(known, _apart(found, F.col("plain_spans")))))))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as in ``<email>``.

    Overlapping spans become one mark, that of the first. All columns are
    kept, and ``n_chars``, if there is one, follows the text; null texts stay
    null.
    """
    found = find_personal_data(docs.select("text", F.struct("*").alias("_row")), learn_descriptions(docs))

    def piece(x: Column, at: Column) -> Column:
        gap = F.substring(F.col("text"), (at + 1).cast("int"), (x["start"] - at).cast("int"))
        rest = F.substring(F.col("text"), (at + 1).cast("int"), F.length("text"))
        return F.when(x.isNull(), rest).when(x["start"] >= at, F.concat(gap, F.lit("<"), x["kind"], F.lit(">"))).otherwise("")

    # one more place than there are spans: the last piece is the text after them
    places = F.concat(F.array(F.lit(0).cast("bigint")), _running(F.transform("spans", lambda x: x["end"]), F.greatest))
    clean = found.withColumn("_clean", F.when(F.size("spans") == 0, F.col("text")).otherwise(F.array_join(F.zip_with("spans", places, piece), "")))
    columns = {"text": F.col("_clean"), "n_chars": F.length("_clean").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return clean.select(*[columns[c].alias(c) if c in columns else F.col("_row")[c].alias(c) for c in docs.columns])
