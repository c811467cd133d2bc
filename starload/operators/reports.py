"""Sales, profit, customer, product and geography reports over the star.

Every report aggregates the fact before it meets a dimension wherever the
measure allows (sums are decomposable, distinct order counts are kept exact by
pre-aggregating on the order), so joins and windows see dimension-sized data,
not fact-sized data. Sums stay in decimal; ratios are computed from the
finished sums as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.facts import calendar_for_join
from starload.session import ensure_checkpoint_dir

# Most products of one order whose pairs one task makes at a time.
PAIR_BLOCK = 1000
# Product categories laid out as columns by the segment pivot: (column, stored value).
PIVOT_CATEGORIES = [
    ("Furniture", "Furniture"),
    ("OfficeSupplies", "Office Supplies"),
    ("Technology", "Technology"),
]


def margin(sales: Column, profit: Column) -> Column:
    """profit / sales as double, NULL when sales are 0 or NULL."""
    return F.when(sales != 0, profit.cast("double") / sales.cast("double"))


def _money_sum(c: str) -> Column:
    """Sum of a DECIMAL(10,2) column, as DECIMAL(20,2) even over partial sums."""
    return F.sum(c).cast("decimal(20,2)")


def _measures() -> list[Column]:
    return [
        _money_sum("Sales").alias("total_sales"),
        _money_sum("Profit").alias("total_profit"),
        F.sum("Quantity").cast("bigint").alias("total_quantity"),
        F.count_distinct("OrderID").alias("order_count"),
    ]


def _with_margin(df: DataFrame) -> DataFrame:
    return df.withColumn("profit_margin", margin(F.col("total_sales"), F.col("total_profit")))


def _per_order(facts: DataFrame, key: str) -> DataFrame:
    """Facts summed per (key, OrderID): exact for sums and distinct order counts."""
    return facts.groupBy(key, "OrderID").agg(
        F.sum("Sales").alias("Sales"), F.sum("Profit").alias("Profit"),
        F.sum("Quantity").alias("Quantity"))


def kpi_summary(facts: DataFrame) -> DataFrame:
    """Headline figures over all fact rows, one row even when the fact is empty."""
    return facts.agg(
        *_measures(),
        F.count_distinct("CustomerKey").alias("customer_count"),
        F.avg(F.col("Discount").cast("double")).alias("avg_discount"),
    ).select("total_sales", "total_profit", "total_quantity", "order_count",
             margin(F.col("total_sales"), F.col("total_profit")).alias("profit_margin"),
             "customer_count", "avg_discount")


def sales_profit_analysis(facts: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Measures by Year, Quarter, Month, MonthName and Category."""
    per = facts.select("ProductKey", "OrderDateKey", "OrderID", "Sales", "Profit", "Quantity")
    cal = calendar_for_join(dates.select("DateKEY", "Year", "Quarter", "Month", "MonthName"))
    joined = (per.join(products.select("ProductKey", "Category"), "ProductKey")
              .join(cal, per["OrderDateKey"] == cal["DateKEY"]))
    return _with_margin(joined.groupBy("Year", "Quarter", "Month", "MonthName", "Category")
                        .agg(*_measures()))


def rank_within(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add ``name``, the rank of each row by falling ``value`` in its ``group``; ties share a rank.

    A group may hold a large share of all rows, so it is spread over tasks by
    value: each ranks its own part and adds the number of rows in earlier parts.
    Equal values always fall into one part. The parts are written first, as
    their bounds are sampled and must not change between the two uses.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order = F.col(value).desc_nulls_last()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = (df.repartitionByRange(parts, F.col(group), order)
             .withColumn("_part", F.spark_partition_id())
             .withColumn("_local", F.rank().over(Window.partitionBy("_part", group).orderBy(order)))
             .checkpoint(eager=True))
    before = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (local.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_at")).agg(F.count("*").alias("_n"))
               .select("_group", "_at", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    same_part = (F.col("_part") == F.col("_at")) & F.col(group).eqNullSafe(F.col("_group"))
    return (local.join(offsets, same_part)
            .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
            .drop("_part", "_local", "_group", "_at", "_n", "_offset"))


def customer_analysis(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Measures per customer, ranked by sales within Segment (ties share a rank).

    Facts are reduced to one row per customer before the join.
    """
    totals = facts.groupBy("CustomerKey").agg(*_measures())
    joined = totals.join(customers.select("CustomerKey", "CustomerID", "CustomerName", "Segment"),
                         "CustomerKey")
    return rank_within(_with_margin(joined), "Segment", "total_sales", "sales_rank").select(
        "CustomerKey", "CustomerID", "CustomerName", "Segment", "total_sales", "total_profit",
        "total_quantity", "order_count", "profit_margin", "sales_rank")


def product_analysis(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Measures per product row, ranked by profit within Category."""
    totals = facts.groupBy("ProductKey").agg(*_measures())
    joined = totals.join(
        products.select("ProductKey", "ProductID", "ProductName", "Category", "SubCategory"),
        "ProductKey")
    return rank_within(_with_margin(joined), "Category", "total_profit", "profit_rank").select(
        "ProductKey", "ProductID", "ProductName", "Category", "SubCategory", "total_sales",
        "total_profit", "total_quantity", "order_count", "profit_margin", "profit_rank")


def geographic_distribution(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Measures by customer location with country, region and state subtotals.

    ``level`` counts the rolled-up trailing columns (0 to 4), which tells a
    subtotal's NULL from a real NULL location.
    """
    per = _per_order(facts, "CustomerKey")
    geo = ["Country", "Region", "StateName", "City"]
    joined = per.join(customers.select("CustomerKey", *geo), "CustomerKey")
    level = sum((F.grouping(c) for c in geo[1:]), F.grouping(geo[0])).cast("int")
    out = joined.rollup(*geo).agg(*_measures(), level.alias("level"))
    return _with_margin(out).select(*geo, "level", "total_sales", "total_profit",
                                    "total_quantity", "order_count", "profit_margin")


def _category_year(facts: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    per = facts.groupBy("ProductKey", "OrderDateKey").agg(F.sum("Sales").alias("Sales"))
    cal = calendar_for_join(dates.select("DateKEY", "Year"))
    return (per.join(products.select("ProductKey", "Category"), "ProductKey")
            .join(cal, per["OrderDateKey"] == cal["DateKEY"])
            .groupBy("Year", "Category").agg(_money_sum("Sales").alias("total_sales")))


def sales_year_over_year(facts: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Yearly sales per category with growth against the same category's previous year."""
    yearly = _category_year(facts, products, dates)
    prev = yearly.select((F.col("Year") + 1).alias("_year"), F.col("Category").alias("_cat"),
                         F.col("total_sales").alias("prev_sales"))
    cond = (yearly["Year"] == prev["_year"]) & yearly["Category"].eqNullSafe(prev["_cat"])
    joined = yearly.join(prev, cond, "left")
    growth = F.when(F.col("prev_sales") != 0,
                    (F.col("total_sales") - F.col("prev_sales")).cast("double")
                    / F.col("prev_sales").cast("double"))
    return joined.select("Year", "Category", "total_sales", "prev_sales", growth.alias("growth"))


def cumulative_monthly_sales(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Monthly sales with the running total since the start of each year."""
    per = facts.groupBy("OrderDateKey").agg(F.sum("Sales").alias("Sales"))
    cal = calendar_for_join(dates.select("DateKEY", "Year", "Month"))
    monthly = (per.join(cal, per["OrderDateKey"] == cal["DateKEY"])
               .groupBy("Year", "Month").agg(_money_sum("Sales").alias("total_sales")))
    w = Window.partitionBy("Year").orderBy("Month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("ytd_sales", F.sum("total_sales").over(w)).select(
        "Year", "Month", "total_sales", F.col("ytd_sales").cast("decimal(20,2)").alias("ytd_sales"))


def segment_category_pivot(facts: DataFrame, customers: DataFrame,
                           products: DataFrame) -> DataFrame:
    """Sales per customer Segment, one column per product category.

    A segment whose rows all have other categories still gets its row, with
    NULL in the three columns.
    """
    per = facts.groupBy("CustomerKey", "ProductKey").agg(F.sum("Sales").alias("Sales"))
    joined = (per.join(customers.select("CustomerKey", "Segment"), "CustomerKey")
              .join(products.select("ProductKey", "Category"), "ProductKey"))
    return joined.groupBy("Segment").agg(*[
        F.sum(F.when(F.col("Category") == F.lit(value), F.col("Sales"))).cast("decimal(20,2)")
        .alias(name)
        for name, value in PIVOT_CATEGORIES
    ])


def top_n_customers(facts: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """Customers ranked by total sales, ranks up to ``n``; ties at the cut included.

    The n-th largest total comes from a distributed top-k (each task keeps its
    n best), so no task ever holds more than n rows plus the result.
    """
    totals = facts.groupBy("CustomerKey").agg(_money_sum("Sales").alias("total_sales")).join(
        customers.select("CustomerKey", "CustomerID", "CustomerName"), "CustomerKey")
    top = totals.orderBy(F.col("total_sales").desc_nulls_last()).limit(n).collect()
    if not top:
        return totals.limit(0).select(F.lit(1).alias("sales_rank"), "CustomerKey", "CustomerID",
                                      "CustomerName", "total_sales")
    cut = top[-1]["total_sales"]
    head = totals.filter(F.col("total_sales") >= F.lit(cut)) if cut is not None else totals
    w = Window.orderBy(F.col("total_sales").desc_nulls_last())
    return head.withColumn("sales_rank", F.rank().over(w)).filter(F.col("sales_rank") <= n).select(
        "sales_rank", "CustomerKey", "CustomerID", "CustomerName", "total_sales")


def order_totals(facts: DataFrame) -> DataFrame:
    """Per OrderID: earliest date key, line count and summed measures."""
    return facts.groupBy("OrderID").agg(
        F.min("OrderDateKey").alias("order_date_key"),
        F.count(F.lit(1)).alias("line_count"),
        _money_sum("Sales").alias("total_sales"),
        _money_sum("Profit").alias("total_profit"),
        F.sum("Quantity").cast("bigint").alias("total_quantity"),
    )


def new_customers_by_month(facts: DataFrame) -> DataFrame:
    """How many customers place their first order in each month."""
    first = facts.groupBy("CustomerKey").agg(F.min("OrderDateKey").alias("k"))
    return first.groupBy(
        (F.col("k") / 10000).cast("int").alias("Year"),
        ((F.col("k") / 100).cast("int") % 100).cast("int").alias("Month"),
    ).agg(F.count(F.lit(1)).alias("new_customers"))


def approx_customers_by_month(facts: DataFrame, dates: DataFrame,
                              rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per month (HyperLogLog++, mergeable sketches)."""
    cal = calendar_for_join(dates.select("DateKEY", "Year", "Month"))
    joined = facts.select("OrderDateKey", "CustomerKey").join(
        cal, F.col("OrderDateKey") == cal["DateKEY"])
    return joined.groupBy("Year", "Month").agg(
        F.approx_count_distinct("CustomerKey", rsd).alias("approx_customers"))


def approx_sales_quantiles(facts: DataFrame, products: DataFrame,
                           accuracy: int = 10_000) -> DataFrame:
    """Per Category: line count, approximate median and 90th percentile of Sales.

    ``percentile_approx`` merges per-task sketches, so a hot category is never
    gathered in one place; rank error is about 1/accuracy.
    """
    joined = facts.select("ProductKey", "Sales").join(
        products.select("ProductKey", "Category"), "ProductKey")
    q = F.percentile_approx("Sales", [0.5, 0.9], accuracy)
    return joined.groupBy("Category").agg(F.count(F.lit(1)).alias("line_count"),
                                          q.alias("_q")).select(
        "Category", "line_count", F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(10,2)").alias("p90"))


def discount_profit_regression(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Per Category, least-squares fit of margin (Profit/Sales) on Discount.

    Built from one pass of moment aggregates, so it is distributed and
    partially aggregated. slope, intercept and r2 are NULL when Discount has no
    variance; r2 is also NULL when the margin has none.
    """
    joined = (facts.filter(F.col("Sales") != 0)
              .select("ProductKey", F.col("Discount").cast("double").alias("x"),
                      (F.col("Profit").cast("double") / F.col("Sales").cast("double")).alias("y"))
              .join(products.select("ProductKey", "Category"), "ProductKey"))
    m = joined.groupBy("Category").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"))
    has_x = F.col("vx") > 0
    slope = F.when(has_x, F.col("cxy") / F.col("vx"))
    r2 = F.when(has_x & (F.col("vy") > 0),
                F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    return m.select("Category", "n", slope.alias("slope"),
                    F.when(has_x, F.col("my") - slope * F.col("mx")).alias("intercept"),
                    r2.alias("r2"))


def delivery_times(typed: DataFrame) -> DataFrame:
    """Days from order to shipment per order month and ship mode: mean, 90th percentile and lines shipped too early.

    Lines are counted per number of days first. The percentile is exact: the first
    number of days at which the running count reaches nine tenths.
    """
    group = ["Year", "Month", "ShipMode"]
    counts = typed.groupBy(
        F.year("OrderDate").alias("Year"), F.month("OrderDate").alias("Month"), "ShipMode",
        F.date_diff("ShipDate", "OrderDate").alias("days")).agg(F.count("*").alias("n"))
    up_to = F.sum("n").over(Window.partitionBy(*group).orderBy("days"))
    reached = 10 * up_to >= 9 * F.sum("n").over(Window.partitionBy(*group))
    return counts.withColumn("_reached", reached).groupBy(*group).agg(
        F.sum("n").alias("line_count"),
        (F.sum(F.col("n") * F.col("days")).cast("double") / F.sum("n")).alias("avg_days"),
        F.min(F.when(F.col("_reached"), F.col("days"))).alias("p90_days"),
        F.sum(F.when(F.col("days") < 0, F.col("n")).otherwise(0)).alias("early_lines"))


def customer_retention(facts: DataFrame) -> DataFrame:
    """Per month of a customer's first order, how many customers ordered again how many months later.

    One shuffle brings each customer's months together; a year of orders has at most twelve.
    """
    month = (F.col("OrderDateKey") / 10000).cast("int") * 12 + (F.col("OrderDateKey") / 100).cast("int") % 100 - 1
    months = facts.groupBy("CustomerKey").agg(F.collect_set(month).alias("months"))
    active = (months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
              .groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count("*").alias("active_customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("first"))
    return active.withColumn("cohort_size", size).select(
        F.floor(F.col("first") / 12).cast("int").alias("cohort_year"), (F.col("first") % 12 + 1).alias("cohort_month"), "months_since",
        "active_customers", "cohort_size", (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def customer_rfm(facts: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 by last order, number of orders and sales.

    The score says which fifth of all customers has smaller values; equal values share a score.
    """
    scored = facts.groupBy("CustomerKey").agg(
        F.max("OrderDateKey").alias("last_order"), F.count_distinct("OrderID").alias("order_count"), _money_sum("Sales").alias("total_sales"))
    customers = facts.select("CustomerKey").distinct().count()
    scores = {"recency_score": "last_order", "frequency_score": "order_count", "monetary_score": "total_sales"}
    for score, value in scores.items():
        # Ranked by the falling negative, so the rank counts the smaller values.
        ranked = rank_within(scored.withColumns({"_all": F.lit(0), "_negative": -F.col(value)}), "_all", "_negative", "_rank")
        scored = ranked.withColumn(score, (F.floor(5 * (F.col("_rank") - 1).cast("bigint") / customers) + 1).cast("int")).drop("_all", "_negative", "_rank")
    return scored


def products_bought_together(facts: DataFrame, products: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """Pairs of products that occur in one order, and how much more often than chance.

    An order of more than ``block`` products is divided into blocks by a hash. Each
    two blocks meet in a join key of their own, so no task makes all pairs of a large order.
    """
    ensure_checkpoint_dir(facts.sparkSession)
    baskets = (facts.select("OrderID", "ProductKey").join(products.select("ProductKey", "ProductID"), "ProductKey")
               .select("OrderID", "ProductID").distinct().checkpoint())
    orders = baskets.groupBy("OrderID").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = baskets.join(orders, "OrderID").withColumn("block", F.pmod(F.hash("ProductID"), "blocks"))
    one = placed.select("OrderID", F.col("ProductID").alias("one"), F.col("block").alias("i"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("j"))
    other = placed.select("OrderID", F.col("ProductID").alias("other"), F.explode(F.sequence(F.lit(0), "block")).alias("i"), F.col("block").alias("j"))
    pairs = one.join(other, ["OrderID", "i", "j"]).where("i < j or one < other")
    together = pairs.groupBy(F.least("one", "other").alias("product_a"), F.greatest("one", "other").alias("product_b")).agg(
        F.count("*").alias("orders_together"))

    sold = baskets.groupBy("ProductID").agg(F.count("*").alias("n"))
    lift = F.col("orders_together").cast("double") * orders.count() / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (together.join(sold.select(F.col("ProductID").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
            .join(sold.select(F.col("ProductID").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")))
