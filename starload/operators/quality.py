"""Rejection reasons, the error log and data-quality checks.

The warehouse declares NOT NULL, width, unique and foreign-key constraints.
Parquet enforces none of them, so each becomes a check job that returns its
violations; loads run the checks before writing and stop when any fail.
Checks are single aggregations (one scan, partial aggregation before the
shuffle) followed by an ``unpivot`` into one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload import schemas as S
from starload.functions import text
from starload.operators import cleaning


class CheckFailed(Exception):
    """A load refused its input; ``problems`` names the offending columns or keys."""

    def __init__(self, message: str, problems: Sequence[str] = ()):
        super().__init__(message)
        self.problems = list(problems)


def classify_errors(raw: DataFrame, keep: Sequence[str] = ("RawID",)) -> DataFrame:
    """Raw rows with ``Reason``: the first rejection reason that applies, or NULL.

    The reason is computed from the same cleaned expressions the typed load
    uses, so a line is rejected here exactly when the load would drop it as
    invalid. Ranking among duplicates plays no part.
    """
    exprs = cleaning.cleaned_columns()
    staged = raw.select(
        *[F.col(c).alias(f"_keep_{c}") for c in keep],
        *[e.alias(c) for c, e in exprs.items()],
    )
    return staged.select(
        *[F.col(f"_keep_{c}").alias(c) for c in keep],
        cleaning.reason_column().alias("Reason"),
    )


def serialize_raw(cols: Sequence[str] = tuple(S.PAYLOAD_FIELDS), sep: str = "|") -> Column:
    """Pipe-join the raw, untrimmed fields; NULL fields are skipped entirely."""
    return F.concat_ws(sep, *[F.col(c) for c in cols])


def error_log(raw: DataFrame, run_ts: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """One error-log row per rejected raw row, repeated rows each logged.

    ``run_ts`` stamps ErrorAt; by default the load's local time. Source IDs are
    the raw, untrimmed values. ``keep`` names columns that go before the log's own.
    """
    ts = F.localtimestamp() if run_ts is None else run_ts
    classified = classify_errors(
        raw.withColumns({"_rawrow": serialize_raw(), "_at": ts}), keep=("OrderID", "ProductID", "_rawrow", "_at", *keep)
    )
    return classified.filter(F.col("Reason").isNotNull()).select(
        *keep,
        F.col("_at").cast("timestamp_ntz").alias("ErrorAt"),
        F.lit(S.ERROR_STAGE).alias("ErrorStage"),
        F.col("Reason"),
        F.col("OrderID").alias("Source_orderID"),
        F.col("ProductID").alias("Source_productID"),
        F.col("_rawrow").alias("RAWROW"),
    )


def _unpivot_counts(wide: DataFrame, ids: Sequence[str], value: str) -> DataFrame:
    cols = [c for c in wide.columns if c not in ids]
    return wide.unpivot(list(ids), cols, "column_name", value)


def check_not_null(df: DataFrame, cols: Sequence[str] = tuple(S.NOT_NULL_FIELDS),
                   by: Sequence[str] = ()) -> DataFrame:
    """NULL count per required column, every column listed (0 when clean)."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return _unpivot_counts(wide, by, "null_count")


def check_lengths(df: DataFrame, widths: dict[str, int] | None = None,
                  by: Sequence[str] = ()) -> DataFrame:
    """Count of values longer than their declared width, per column."""
    widths = S.TYPED_WIDTHS if widths is None else widths
    aggs = [F.count_if(text.code_point_length(F.col(c)) > F.lit(n)).alias(c)
            for c, n in widths.items()]
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    width_of = F.create_map(*[x for c, n in widths.items() for x in (F.lit(c), F.lit(n))])
    counts = _unpivot_counts(wide, by, "too_long")
    return counts.select(*by, "column_name", width_of[F.col("column_name")].alias("width"),
                         "too_long")


def load_violations(typed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per load (``by`` group), the typed columns that break NULL or width rules.

    One aggregation computes every count; ``problems`` lists failing columns
    as ``null:<col>`` or ``width:<col>``, empty when the load may proceed.
    ``failed`` has the counts of these columns, ``typed_rows`` that of all rows.
    """
    nn = [F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in S.NOT_NULL_FIELDS]
    wd = [F.count_if(text.code_point_length(F.col(c)) > F.lit(n)).alias(f"width:{c}")
          for c, n in S.TYPED_WIDTHS.items()]
    counts = [*nn, *wd, F.count(F.lit(1)).alias("typed_rows")]
    wide = typed.groupBy(*by).agg(*counts) if by else typed.agg(*counts)
    names = [f"null:{c}" for c in S.NOT_NULL_FIELDS] + [f"width:{c}" for c in S.TYPED_WIDTHS]
    problems = F.filter(
        F.array(*[F.when(F.col(f"`{n}`") > 0, F.lit(n)) for n in names]),
        lambda x: x.isNotNull(),
    )
    none = F.lit(0).cast("bigint")
    failed = F.filter(
        F.array(*[F.struct(F.lit(c).alias("column_name"),
                           (F.col(f"`null:{c}`") if c in S.NOT_NULL_FIELDS else none).alias("null_count"),
                           (F.col(f"`width:{c}`") if c in S.TYPED_WIDTHS else none).alias("too_long"))
                  for c in S.TYPED_FIELDS]),
        lambda x: (x["null_count"] > 0) | (x["too_long"] > 0),
    )
    return wide.select(*by, "typed_rows", problems.alias("problems"), failed.alias("failed"))


def _fails(c: str) -> Column:
    """Whether column ``c`` of a typed row is NULL against the rules or wider than declared."""
    missing = F.col(c).isNull() if c in S.NOT_NULL_FIELDS else F.lit(False)
    wide = text.code_point_length(F.col(c)) > F.lit(S.TYPED_WIDTHS[c]) if c in S.TYPED_WIDTHS else F.lit(False)
    return missing | F.coalesce(wide, F.lit(False))


def failing_columns() -> Column:
    """The columns of a typed row that would fail a batch load, in schema order."""
    return F.filter(F.array(*[F.when(_fails(c), F.lit(c)) for c in S.TYPED_FIELDS]), lambda c: c.isNotNull())


def passes_checks() -> Column:
    """Whether a valid typed row also has its names and keeps the widths that a batch load checks."""
    named = F.col("ShipMode").isNotNull() & F.col("CustomerName").isNotNull() & F.col("ProductName").isNotNull()
    fits = [F.coalesce(text.code_point_length(F.col(c)) <= F.lit(n), F.lit(True)) for c, n in S.TYPED_WIDTHS.items()]
    return reduce(Column.__and__, fits, named)


def assert_loadable(typed: DataFrame) -> None:
    """Raise :class:`CheckFailed` naming the columns that break the typed rules."""
    problems = load_violations(typed).first()["problems"]
    if problems:
        raise CheckFailed("typed rows violate NOT NULL or width rules: " + ", ".join(problems),
                          problems)


def check_unique(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Key values that occur more than once; NULL keys count as values."""
    rendered = (F.col(keys[0]).cast("string") if len(keys) == 1
                else F.concat_ws("|", *[F.col(k).cast("string") for k in keys]))
    return (
        df.groupBy(*keys).count()
        .filter(F.col("count") > 1)
        .select(F.lit(table_name).alias("table_name"), rendered.alias("key_value"),
                F.col("count").alias("occurrences"))
    )


def check_star_unique(star: S.Star) -> DataFrame:
    """Repeated keys of the three stored star tables."""
    return (
        check_unique(star.customers, ["CustomerKey"], "star_customers")
        .unionByName(check_unique(star.products, ["ProductKey"], "star_products"))
        .unionByName(check_unique(star.facts, S.FACT_KEY, "star_facts"))
    )


def check_foreign_keys(facts: DataFrame, customers: DataFrame, products: DataFrame,
                       dates: DataFrame) -> DataFrame:
    """Non-NULL fact keys that match no dimension or calendar row.

    Facts are first reduced to one row per key value (partial aggregation), so
    the anti joins see distinct keys only, never the fact's rows.
    """
    refs = [
        ("CustomerKey", customers.select(F.col("CustomerKey").cast("bigint").alias("k"))),
        ("ProductKey", products.select(F.col("ProductKey").cast("bigint").alias("k"))),
        ("OrderDateKey", dates.select(F.col("DateKEY").cast("bigint").alias("k"))),
    ]
    out = None
    for name, ref in refs:
        used = (facts.filter(F.col(name).isNotNull())
                .groupBy(F.col(name).cast("bigint").alias("k")).count())
        missing = used.join(ref, "k", "left_anti").select(
            F.lit(name).alias("key_name"), F.col("k").alias("key_value"),
            F.col("count").alias("fact_rows"))
        out = missing if out is None else out.unionByName(missing)
    return out


def table_count(df: DataFrame, name: str) -> DataFrame:
    """One row: the label and the table's row count (0 for an empty table)."""
    return df.agg(F.count(F.lit(1)).alias("Cnt")).select(
        F.lit(name).alias("TableName"), F.col("Cnt").cast("bigint"))


def load_audit(star: S.Star) -> DataFrame:
    """Row counts of the four star tables, labelled as the warehouse reports them."""
    out = None
    for key, df in star.tables().items():
        row = table_count(df, S.AUDIT_NAMES[key])
        out = row if out is None else out.unionByName(row)
    return out


def dedup_losers(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Valid raw rows dropped because another version of their line ranks first.

    Output: one row per lost raw row (copies each), with the trimmed keys and
    whether the group's winner is valid. When it is not, the whole group is
    lost. Copies of the winner itself count as lost, one copy being kept.

    Rows are first counted per (group, RawID); rows with one RawID are copies,
    so the counts stand for them exactly. Only those counts meet the winners
    in a null-safe join, so a hot group reaches the join pre-aggregated.
    """
    cleaned = cleaning.clean_feed(raw, keep=("RawID", *by))
    keyed = [*by, *S.LINE_KEY]
    winners = cleaning.dedup_latest(cleaned, by=by).select(
        *keyed, F.col("RawID").alias("_win_raw"),
        cleaning.valid_condition().alias("winner_valid"))
    valid_counts = (cleaned.filter(cleaning.valid_condition())
                    .groupBy(*keyed, "RawID").count())
    cond = [valid_counts[k].eqNullSafe(winners[k]) for k in keyed]
    joined = valid_counts.join(winners, cond, "inner").select(
        *[valid_counts[k] for k in keyed], valid_counts["RawID"], "count", "_win_raw",
        "winner_valid")
    lost = F.when(F.col("RawID") == F.col("_win_raw"), F.col("count") - 1).otherwise(
        F.col("count"))
    return (
        joined.withColumn("_lost", lost)
        .filter(F.col("_lost") > 0)
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_lost").cast("int"))))
        .select(*by, "RawID", "OrderID", "ProductID", "winner_valid")
    )
