"""Cleaning, typing and deduplication of raw order lines.

Each step is a pure DataFrame-to-DataFrame function built from Spark
expressions. :func:`clean_feed` applies all of them in one projection, so the
raw feed is scanned once and every cleaned column is computed inside one
whole-stage-codegen span.

Order of the cleaning rules, per field:

* the sixteen text and date fields are trimmed (U+0020 only);
* the eight optional attributes turn empty text into NULL;
* customer and product names are cut to 100 and 200 characters;
* dates are parsed by the first matching layout (ISO, M/d/yyyy, d/M/yyyy);
* Sales and Profit lose their thousands commas and become DECIMAL(10,2);
* Quantity becomes INT and Discount DECIMAL(5,2), commas not removed;
* a missing Country becomes "United States";
* a Discount above 1 is read as a percentage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload import schemas as S
from starload.functions import dates, numbers, text
from starload.session import tasks_for

REASON_MISSING_KEYS = "Missing keys"
REASON_BAD_DATES = "Bad dates"
REASON_BAD_NUMERICS = "Bad numerics"

# Size of the bit table that marks order lines, in words of 64 bits.
MARK_WORDS = 1 << 20


def trim_columns(df: DataFrame, cols: Sequence[str] = tuple(S.TRIMMED_FIELDS)) -> DataFrame:
    """Trim leading and trailing spaces of ``cols``; other columns pass through."""
    return df.withColumns({c: text.trim_spaces(F.col(c)) for c in cols})


def blank_to_null(df: DataFrame, cols: Sequence[str] = tuple(S.BLANKABLE_FIELDS)) -> DataFrame:
    """Trim ``cols`` and turn the empty results into NULL."""
    return df.withColumns({c: text.blank_to_null(text.trim_spaces(F.col(c))) for c in cols})


def truncate_columns(df: DataFrame, widths: dict[str, int] | None = None) -> DataFrame:
    """Trim and cut each column to its width in code points."""
    widths = S.TRUNCATED_FIELDS if widths is None else widths
    return df.withColumns(
        {c: text.truncate(text.trim_spaces(F.col(c)), n) for c, n in widths.items()}
    )


def normalize_dates(df: DataFrame, cols: Sequence[str] = tuple(S.DATE_FIELDS)) -> DataFrame:
    """Trim and parse mixed-format date text into DATE columns."""
    return df.withColumns({c: dates.parse_mixed_date(text.trim_spaces(F.col(c))) for c in cols})


def type_money(df: DataFrame, cols: Sequence[str] = tuple(S.MONEY_FIELDS)) -> DataFrame:
    """Amount text to DECIMAL(10,2), NULL when it does not convert."""
    return df.withColumns({c: numbers.to_money(F.col(c)) for c in cols})


def type_numbers(df: DataFrame) -> DataFrame:
    """Quantity to INT and Discount to DECIMAL(5,2), NULL when they do not convert."""
    return df.withColumns({
        "Quantity": numbers.to_int(F.col("Quantity")),
        "Discount": numbers.to_discount(F.col("Discount")),
    })


def fill_defaults(df: DataFrame, defaults: dict[str, str] | None = None) -> DataFrame:
    """Trim each column; NULL or empty results take the column's default."""
    defaults = {"Country": S.DEFAULT_COUNTRY} if defaults is None else defaults
    return df.withColumns({
        c: F.coalesce(text.blank_to_null(text.trim_spaces(F.col(c))), F.lit(v))
        for c, v in defaults.items()
    })


def normalize_discount(df: DataFrame, col: str = "Discount") -> DataFrame:
    """Rescale an already typed discount: values above 1 are percentages."""
    return df.withColumn(col, numbers.rescale_percent(F.col(col)))


def cleaned_columns() -> dict[str, Column]:
    """Expressions of the twenty typed columns over the raw text columns."""
    trimmed = {c: text.trim_spaces(F.col(c)) for c in S.TRIMMED_FIELDS}
    out: dict[str, Column] = {}
    for c in S.TYPED_FIELDS:
        if c in S.DATE_FIELDS:
            out[c] = dates.parse_mixed_date(trimmed[c])
        elif c == "Country":
            out[c] = F.coalesce(text.blank_to_null(trimmed[c]), F.lit(S.DEFAULT_COUNTRY))
        elif c in S.BLANKABLE_FIELDS:
            out[c] = text.blank_to_null(trimmed[c])
        elif c in S.TRUNCATED_FIELDS:
            out[c] = text.truncate(trimmed[c], S.TRUNCATED_FIELDS[c])
        elif c in S.MONEY_FIELDS:
            out[c] = numbers.to_money(F.col(c))
        elif c == "Quantity":
            out[c] = numbers.to_int(F.col(c))
        elif c == "Discount":
            out[c] = numbers.rescale_percent(numbers.to_discount(F.col(c)))
        else:
            out[c] = trimmed[c]
    return out


def tolerant_columns() -> dict[str, Column]:
    """The columns of :func:`cleaned_columns`, with more texts read as dates and numbers.

    Slash dates may have a two-digit year, amounts a leading dollar sign, quantities
    commas or a point and zeros at the end, and discounts a percent sign.
    """
    return cleaned_columns() | {
        **{c: dates.parse_mixed_date(dates.with_century(text.trim_spaces(F.col(c)))) for c in S.DATE_FIELDS},
        **{c: numbers.to_money(numbers.without_dollar(F.col(c))) for c in S.MONEY_FIELDS},
        "Quantity": numbers.to_whole(F.col("Quantity")),
        "Discount": numbers.to_share(F.col("Discount")),
    }


def clean_feed(raw: DataFrame, keep: Sequence[str] = ("RawID",), tolerant: bool = False) -> DataFrame:
    """Clean and type raw lines in one projection, keeping ``keep`` untouched.

    The result has ``keep`` followed by the twenty typed columns; values that do
    not parse are NULL. Nothing is filtered or deduplicated here.
    """
    exprs = tolerant_columns() if tolerant else cleaned_columns()
    return raw.select(*[F.col(c) for c in keep], *[e.alias(c) for c, e in exprs.items()])


def valid_condition() -> Column:
    """True for a cleaned line whose keys, dates and measures are all present."""
    required = ["OrderID", "CustomerID", "ProductID", "OrderDate", "ShipDate",
                "Sales", "Quantity", "Discount", "Profit"]
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return cond


def reason_column() -> Column:
    """The first rejection reason of a cleaned line, or NULL when it is valid.

    Missing keys (a trimmed ID is NULL; empty text is not missing) wins over bad
    dates, which wins over bad numerics.
    """
    return (
        F.when(
            F.col("OrderID").isNull() | F.col("ProductID").isNull() | F.col("CustomerID").isNull(),
            F.lit(REASON_MISSING_KEYS),
        )
        .when(F.col("OrderDate").isNull() | F.col("ShipDate").isNull(), F.lit(REASON_BAD_DATES))
        .when(
            F.col("Sales").isNull() | F.col("Quantity").isNull()
            | F.col("Discount").isNull() | F.col("Profit").isNull(),
            F.lit(REASON_BAD_NUMERICS),
        )
    )


def require_fields(cleaned: DataFrame) -> DataFrame:
    """Keep cleaned lines whose keys, dates and measures are all present."""
    return cleaned.filter(valid_condition())


def raw_id_number(c: Column) -> Column:
    """RawID read as a whole number; NULL (ranked last) when it is not one."""
    return F.when(c.rlike(numbers.INTEGER_SHAPE), c.try_cast("decimal(38,0)"))


def latest_first_order() -> list[Column]:
    """Ranking of versions of one order line, best first.

    Latest parsed OrderDate first (NULL last), then RawID as a number, then the
    cleaned columns in schema order, all ascending with NULLs last. RawID text
    closes the order, so tied rows are exact copies of one exported line.
    """
    return [
        F.col("OrderDate").desc_nulls_last(),
        raw_id_number(F.col("RawID")).asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in S.TYPED_FIELDS],
        F.col("RawID").asc_nulls_last(),
    ]


def dedup_latest(
    cleaned: DataFrame,
    keys: Sequence[str] = tuple(S.LINE_KEY),
    by: Sequence[str] = (),
    parts: int | None = None,
    ties: Sequence[str] = (),
    lines: int | None = None,
) -> DataFrame:
    """Keep the best-ranked version of each line per ``by`` + ``keys`` group.

    NULL keys form a group like any other value. Rows are dealt out by group
    before they are ranked: most lines have one version, so sorting each input
    split to drop versions early would cost far more than it saves. With
    ``parts``, the rows of a ``by`` value go to at most that many tasks, which can
    then write them as few files. ``ties`` names columns that close the ranking.
    The number of tasks grows with that of the ``lines``, which are counted if not given.
    """
    deal = [*by, *keys]
    tasks = tasks_for(cleaned.sparkSession, cleaned.count() if lines is None else lines)
    if parts:
        cleaned = cleaned.withColumn("_part", F.pmod(F.xxhash64(*keys), F.lit(parts)))
        deal = [*by, "_part"]
    w = Window.partitionBy(*dict.fromkeys([*deal, *keys])).orderBy(*latest_first_order(), *[F.col(c).asc_nulls_last() for c in ties])
    return (
        (cleaned.repartition(tasks, *deal) if tasks else cleaned.repartition(*deal))
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank", "_part")
    )


def has_line_key() -> Column:
    """Whether a cleaned line has both keys; without them no version of it is valid."""
    return F.col("OrderID").isNotNull() & F.col("ProductID").isNotNull()


def marks_of(hashes: DataFrame) -> DataFrame:
    """A bit table, small enough for a broadcast whatever the input, that marks the hashes in ``_line``."""
    word = F.expr(f"shiftright(_line, 6) & {MARK_WORDS - 1}L").alias("_word")
    return F.broadcast(hashes.groupBy(word).agg(F.expr("bit_or(shiftleft(1L, cast(_line & 63 as int)))").alias("_bits")))


def marks_of_repeated(hashes: DataFrame, tasks: int) -> DataFrame:
    """The bit table of the hashes that ``_line`` holds more than once, counted by ``tasks`` tasks."""
    return marks_of(hashes.repartition(tasks, "_line").groupBy("_line").count().filter("count > 1"))


def with_marks(rows: DataFrame, line: Column, marks: DataFrame, marked: bool = True) -> DataFrame:
    """The rows whose hash ``line`` is marked, or all others. A few hashes share their bit with a marked one."""
    word = F.shiftright(line, 6).bitwiseAND(F.lit(MARK_WORDS - 1).cast("bigint"))
    bit = F.getbit(F.col("_bits"), line.bitwiseAND(F.lit(63).cast("bigint")).cast("int"))
    return rows.join(marks, (word == F.col("_word")) & (bit == 1), "left_semi" if marked else "left_anti")


def raw_to_typed_rows(raw: DataFrame, by: Sequence[str] = (), tolerant: bool = False, parts: int | None = None,
                      lines: int | None = None) -> DataFrame:
    """Typed rows of a load before its checks: clean, rank, keep valid winners.

    Rows are ranked before validation, so an invalid latest version removes
    its whole group, valid older versions included. ``by`` names columns such
    as BatchID that split the input into independent loads; ``tolerant`` reads
    more texts, see :func:`tolerant_columns`, and ``parts`` and ``lines`` are those
    of :func:`dedup_latest`.

    In a large input only lines that may have several versions are exchanged and
    ranked; hashes of the keys tell which. The others stay where they were read.
    """
    def cleaned(rows: DataFrame) -> DataFrame:
        return clean_feed(rows, keep=("RawID", *by), tolerant=tolerant).filter(has_line_key())

    lines = raw.count() if lines is None else lines
    tasks = tasks_for(raw.sparkSession, lines)
    if tasks:
        line = F.xxhash64(*by, *[text.trim_spaces(F.col(c)) for c in S.LINE_KEY])
        marks = marks_of_repeated(raw.filter(has_line_key()).select(line.alias("_line")), tasks)
        several = dedup_latest(cleaned(with_marks(raw, line, marks)), by=by, parts=parts, lines=lines)
        winners = cleaned(with_marks(raw, line, marks, marked=False)).unionByName(several)
    else:
        winners = dedup_latest(cleaned(raw), by=by, parts=parts, lines=lines)
    return require_fields(winners).select(*by, *S.TYPED_FIELDS)
