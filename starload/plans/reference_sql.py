"""Reference SQL (DuckDB dialect) stating what each job returns.

Each entry of :data:`REFERENCE_SQL` is one SELECT over views named after the
warehouse tables (``order_feed``, ``feed_lines``, ``star_customers``,
``star_products``, ``star_facts``). The statements are written independently
of the Spark jobs, directly from the cleaning, ranking and merge rules, and
the tests compare the two.

Jobs that pick a batch choose it the same way here: per-batch inspection
uses the latest BatchID, loads use the latest batch whose typed rows pass
the NULL and width checks. Batch-by-batch loads are stated set-wise: keys and
checks of a batch depend only on that batch and on which IDs came before.
"""

from __future__ import annotations

DEC = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"
INT = "[+-]?[0-9]+"


def _t(c: str) -> str:
    return f"trim({c}, ' ')"


def _date(c: str) -> str:
    x = _t(c)
    return (f"coalesce(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN try_strptime({x}, '%Y-%m-%d')::DATE END, "
            f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN coalesce(try_strptime({x}, '%m/%d/%Y')::DATE, "
            f"try_strptime({x}, '%d/%m/%Y')::DATE) END)")


def _money(c: str) -> str:
    x = f"trim(replace({c}, ',', ''), ' ')"
    return f"CASE WHEN regexp_full_match({x}, '{DEC}') THEN TRY_CAST({x} AS DECIMAL(10,2)) END"


def _int(c: str) -> str:
    x = _t(c)
    return f"CASE WHEN regexp_full_match({x}, '{INT}') THEN TRY_CAST({x} AS INTEGER) END"


def _disc(c: str) -> str:
    x = _t(c)
    return f"CASE WHEN regexp_full_match({x}, '{DEC}') THEN TRY_CAST({x} AS DECIMAL(5,2)) END"


def _rescale(d: str) -> str:
    return f"CASE WHEN {d} > 1 THEN CAST({d} * 0.01 AS DECIMAL(5,2)) ELSE {d} END"


BLANKABLE = ["Segment", "City", "StateName", "PostalCode", "Region", "Category", "SubCategory"]
TYPED = ["OrderID", "OrderDate", "ShipDate", "ShipMode", "CustomerID", "CustomerName", "Segment",
         "Country", "City", "StateName", "PostalCode", "Region", "ProductID", "Category",
         "SubCategory", "ProductName", "Sales", "Quantity", "Discount", "Profit"]
TYPED_LIST = ", ".join(TYPED)
CUST_ATTRS = ["CustomerName", "Segment", "Country", "City", "StateName", "PostalCode", "Region"]
PROD_ATTRS = ["Category", "SubCategory", "ProductName"]
WIDTHS = {"OrderID": 20, "ShipMode": 20, "CustomerID": 20, "ProductID": 20, "CustomerName": 100,
          "Segment": 50, "Country": 50, "City": 50, "StateName": 50, "PostalCode": 50,
          "Region": 50, "Category": 50, "SubCategory": 50, "ProductName": 200}
NOT_NULL = ["OrderID", "OrderDate", "ShipDate", "ShipMode", "CustomerID", "CustomerName",
            "ProductID", "ProductName", "Sales", "Quantity", "Discount", "Profit"]


def cleaned_select(src: str, keep: str) -> str:
    """SELECT of the kept columns and the twenty cleaned columns over ``src``."""
    cols = [
        f"{_t('OrderID')} AS OrderID",
        f"{_date('OrderDate')} AS OrderDate",
        f"{_date('ShipDate')} AS ShipDate",
        f"{_t('ShipMode')} AS ShipMode",
        f"{_t('CustomerID')} AS CustomerID",
        f"left({_t('CustomerName')}, 100) AS CustomerName",
        f"nullif({_t('Segment')}, '') AS Segment",
        f"coalesce(nullif({_t('Country')}, ''), 'United States') AS Country",
        *[f"nullif({_t(c)}, '') AS {c}" for c in ["City", "StateName", "PostalCode", "Region"]],
        f"{_t('ProductID')} AS ProductID",
        *[f"nullif({_t(c)}, '') AS {c}" for c in ["Category", "SubCategory"]],
        f"left({_t('ProductName')}, 200) AS ProductName",
        f"{_money('Sales')} AS Sales",
        f"{_int('Quantity')} AS Quantity",
        f"{_rescale(_disc('Discount'))} AS Discount",
        f"{_money('Profit')} AS Profit",
    ]
    return f"SELECT {keep}, " + ", ".join(cols) + f" FROM {src}"


VALID = ("(OrderID IS NOT NULL AND CustomerID IS NOT NULL AND ProductID IS NOT NULL "
         "AND OrderDate IS NOT NULL AND ShipDate IS NOT NULL AND Sales IS NOT NULL "
         "AND Quantity IS NOT NULL AND Discount IS NOT NULL AND Profit IS NOT NULL)")
REASON = ("CASE WHEN OrderID IS NULL OR ProductID IS NULL OR CustomerID IS NULL THEN 'Missing keys' "
          "WHEN OrderDate IS NULL OR ShipDate IS NULL THEN 'Bad dates' "
          "WHEN Sales IS NULL OR Quantity IS NULL OR Discount IS NULL OR Profit IS NULL "
          "THEN 'Bad numerics' END")
RANK = ("OrderDate DESC NULLS LAST, "
        f"CASE WHEN regexp_full_match(RawID, '{INT}') THEN TRY_CAST(RawID AS DECIMAL(38,0)) END "
        "ASC NULLS LAST, " + ", ".join(f"{c} ASC NULLS LAST" for c in TYPED) + ", RawID ASC NULLS LAST")
CHECK_BAD = " OR ".join(
    [f"{c} IS NULL" for c in NOT_NULL] + [f"coalesce(length({c}) > {n}, false)" for c, n in WIDTHS.items()])

# Cleaned feed, per-batch typed rows, per-batch check outcome and the two batch choices.
FEED_CTES = f"""
cleaned AS ({cleaned_select('order_feed', 'RawID, BatchID, ArrivedAt')}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY BatchID, OrderID, ProductID ORDER BY {RANK}) AS rn
           FROM cleaned),
typed_all AS (SELECT BatchID, {TYPED_LIST} FROM ranked WHERE rn = 1 AND {VALID}),
bad_batches AS (SELECT BatchID, bool_or({CHECK_BAD}) AS bad FROM typed_all GROUP BY BatchID),
batch_ok AS (SELECT f.BatchID, NOT coalesce(x.bad, false) AS ok
             FROM (SELECT DISTINCT BatchID FROM order_feed) f LEFT JOIN bad_batches x USING (BatchID)),
pick AS (SELECT (SELECT max(BatchID) FROM order_feed) AS latest,
                (SELECT max(BatchID) FROM batch_ok WHERE ok) AS loadable),
cal AS (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS DateKEY, CAST(d AS DATE) AS FullDate,
               CAST(day(d) AS INTEGER) AS Day, CAST(month(d) AS INTEGER) AS Month,
               strftime(d, '%B') AS MonthName, CAST(quarter(d) AS INTEGER) AS Quarter,
               CAST(year(d) AS INTEGER) AS Year
        FROM generate_series(DATE '2014-01-04', DATE '2017-12-30', INTERVAL 1 DAY) t(d))
"""


def _first_by(src: str, key: str, attrs: list[str]) -> str:
    order = ", ".join(f"{a} ASC NULLS LAST" for a in attrs)
    cols = ", ".join([key, *attrs])
    return (f"SELECT {cols} FROM (SELECT {cols}, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY {order}) AS r FROM {src}) WHERE r = 1")


def _differs(attrs: list[str], t: str = "t", s: str = "s") -> str:
    return " OR ".join(f"coalesce({t}.{a}, '') <> coalesce({s}.{a}, '')" for a in attrs)


def _changed_list(attrs: list[str]) -> str:
    items = ", ".join(
        f"CASE WHEN coalesce(t.{a}, '') <> coalesce(s.{a}, '') THEN '{a}' END" for a in attrs)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


# Merge of batch typed rows (CTE ``typed_b``) onto the stored star.
MERGE_CTES = f"""
opc AS ({_first_by('typed_b', 'CustomerID', CUST_ATTRS)}),
dp AS (SELECT DISTINCT ProductID, {', '.join(PROD_ATTRS)} FROM typed_b),
fv AS ({_first_by('dp', 'ProductID', PROD_ATTRS)}),
cust_changes AS (
  SELECT t.CustomerKey, t.CustomerID,
         {', '.join(f'CASE WHEN s.CustomerID IS NOT NULL AND ({_differs(CUST_ATTRS)}) THEN s.{a} ELSE t.{a} END AS {a}' for a in CUST_ATTRS)},
         CASE WHEN s.CustomerID IS NULL THEN 'target_only'
              WHEN {_differs(CUST_ATTRS)} THEN 'updated' ELSE 'unchanged' END AS chg
  FROM star_customers t LEFT JOIN opc s USING (CustomerID)
  UNION ALL
  SELECT (SELECT coalesce(max(CustomerKey), 0) FROM star_customers)
           + row_number() OVER (ORDER BY s.CustomerID) AS CustomerKey, s.CustomerID,
         {', '.join(f's.{a}' for a in CUST_ATTRS)}, 'inserted' AS chg
  FROM opc s WHERE NOT EXISTS (SELECT 1 FROM star_customers t WHERE t.CustomerID = s.CustomerID)),
prod_changes AS (
  SELECT t.ProductKey, t.ProductID,
         {', '.join(f'CASE WHEN s.ProductID IS NOT NULL AND ({_differs(PROD_ATTRS)}) THEN s.{a} ELSE t.{a} END AS {a}' for a in PROD_ATTRS)},
         CASE WHEN s.ProductID IS NULL THEN 'target_only'
              WHEN {_differs(PROD_ATTRS)} THEN 'updated' ELSE 'unchanged' END AS chg
  FROM star_products t LEFT JOIN fv s USING (ProductID)
  UNION ALL
  SELECT (SELECT coalesce(max(ProductKey), 0) FROM star_products)
           + row_number() OVER (ORDER BY s.ProductID) AS ProductKey, s.ProductID,
         {', '.join(f's.{a}' for a in PROD_ATTRS)}, 'inserted' AS chg
  FROM fv s WHERE NOT EXISTS (SELECT 1 FROM star_products t WHERE t.ProductID = s.ProductID)),
mc AS (SELECT CustomerKey, CustomerID, {', '.join(CUST_ATTRS)} FROM cust_changes),
mp AS (SELECT ProductKey, ProductID, {', '.join(PROD_ATTRS)} FROM prod_changes),
resolved AS (
  SELECT b.OrderID, c.DateKEY AS OrderDateKey, m.CustomerKey, p.ProductKey,
         b.Sales, b.Quantity, b.Discount, b.Profit
  FROM typed_b b JOIN mp p USING (ProductID) JOIN mc m USING (CustomerID)
  JOIN cal c ON b.OrderDate = c.FullDate),
new_facts AS (
  SELECT r.* FROM resolved r WHERE NOT EXISTS (
    SELECT 1 FROM star_facts f WHERE f.OrderID = r.OrderID AND f.ProductKey = r.ProductKey))
"""

FACT_COLS = "OrderID, OrderDateKey, CustomerKey, ProductKey, Sales, Quantity, Discount, Profit"


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip().rstrip(",") for p in parts if p.strip())


LATEST_B = "(SELECT latest FROM pick)"
LOADABLE_B = "(SELECT loadable FROM pick)"
TYPED_LATEST = f"typed_b AS (SELECT {TYPED_LIST} FROM typed_all WHERE BatchID = {LATEST_B})"
TYPED_LOADABLE = f"typed_b AS (SELECT {TYPED_LIST} FROM typed_all WHERE BatchID = {LOADABLE_B})"
RAW_LATEST = f"raw_b AS (SELECT * FROM ranked WHERE BatchID = {LATEST_B})"
RAW_LOADABLE = f"raw_b AS (SELECT * FROM ranked WHERE BatchID = {LOADABLE_B})"

RAW = ["OrderID", "OrderDate", "ShipDate", "ShipMode", "CustomerID", "CustomerName", "Segment",
       "Country", "City", "StateName", "PostalCode", "Region", "ProductID", "Category",
       "SubCategory", "ProductName", "Sales", "Quantity", "Discount", "Profit"]
TRIMMED = RAW[:16]
CLEAN_FEED = cleaned_select("order_feed", "RawID")

TRIM_COLUMNS_SQL = "SELECT RawID, " + ", ".join(f"{_t(c)} AS {c}" for c in TRIMMED) + " FROM order_feed"
BLANK_TO_NULL_SQL = ("SELECT RawID, " + ", ".join(
    f"nullif({_t(c)}, '') AS {c}" for c in ["Segment", "Country", "City", "StateName",
                                            "PostalCode", "Region", "Category", "SubCategory"])
    + " FROM order_feed")
TRUNCATE_COLUMNS_SQL = (f"SELECT RawID, left({_t('CustomerName')}, 100) AS CustomerName, "
                        f"left({_t('ProductName')}, 200) AS ProductName FROM order_feed")
NORMALIZE_DATES_SQL = (f"SELECT RawID, {_date('OrderDate')} AS OrderDate, "
                       f"{_date('ShipDate')} AS ShipDate FROM order_feed")
TYPE_MONEY_SQL = f"SELECT RawID, {_money('Sales')} AS Sales, {_money('Profit')} AS Profit FROM order_feed"
TYPE_NUMBERS_SQL = (f"SELECT RawID, {_int('Quantity')} AS Quantity, {_disc('Discount')} AS Discount "
                    "FROM order_feed")
FILL_DEFAULTS_SQL = (f"SELECT RawID, coalesce(nullif({_t('Country')}, ''), 'United States') AS Country "
                     "FROM order_feed")
NORMALIZE_DISCOUNT_SQL = f"SELECT RawID, {_rescale(_disc('Discount'))} AS Discount FROM order_feed"
REQUIRE_FIELDS_SQL = f"SELECT RawID, {TYPED_LIST} FROM ({CLEAN_FEED}) WHERE {VALID}"
CLASSIFY_ERRORS_SQL = f"SELECT RawID, {REASON} AS Reason FROM ({CLEAN_FEED})"
SERIALIZE_RAW_SQL = f"SELECT RawID, concat_ws('|', {', '.join(RAW)}) AS RAWROW FROM order_feed"

DEDUP_LATEST_SQL = _with(FEED_CTES, RAW_LATEST) + f"\nSELECT RawID, {TYPED_LIST} FROM raw_b WHERE rn = 1"
DEDUP_LOSERS_SQL = _with(FEED_CTES, RAW_LATEST, f"""
w AS (SELECT BatchID, OrderID, ProductID, {VALID} AS winner_valid FROM raw_b WHERE rn = 1)""") + f"""
SELECT r.RawID, r.OrderID, r.ProductID, w.winner_valid
FROM raw_b r JOIN w ON r.OrderID IS NOT DISTINCT FROM w.OrderID
                   AND r.ProductID IS NOT DISTINCT FROM w.ProductID
WHERE r.rn > 1 AND {' AND '.join('r.' + c + ' IS NOT NULL' for c in ['OrderID', 'CustomerID', 'ProductID', 'OrderDate', 'ShipDate', 'Sales', 'Quantity', 'Discount', 'Profit'])}"""
CHECK_NOT_NULL_SQL = _with(FEED_CTES, TYPED_LATEST) + "\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count "
    "FROM typed_b" for c in NOT_NULL)
CHECK_LENGTHS_SQL = _with(FEED_CTES, TYPED_LATEST) + "\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({n} AS INTEGER) AS width, "
    f"CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) AS too_long FROM typed_b"
    for c, n in WIDTHS.items())

RAW_TO_TYPED_SQL = _with(FEED_CTES, TYPED_LOADABLE) + f"\nSELECT {TYPED_LIST} FROM typed_b"
STAGING_REFRESH_SQL = RAW_TO_TYPED_SQL
ERROR_LOG_SQL = _with(FEED_CTES, f"""
raw_b AS (SELECT * FROM order_feed WHERE BatchID = {LOADABLE_B}),
c AS ({cleaned_select('raw_b', "OrderID AS Source_orderID, ProductID AS Source_productID, "
                      "concat_ws('|', " + ', '.join(RAW) + ") AS RAWROW")})""") + f"""
SELECT (SELECT max(ArrivedAt) FROM raw_b) AS ErrorAt, 'RAW_TO_TYPED' AS ErrorStage,
       {REASON} AS Reason, Source_orderID, Source_productID, RAWROW
FROM c WHERE {REASON} IS NOT NULL"""

ONE_PER_CUSTOMER_SQL = _with(FEED_CTES, TYPED_LOADABLE, MERGE_CTES) + "\nSELECT * FROM opc"
DISTINCT_PRODUCTS_SQL = _with(FEED_CTES, TYPED_LOADABLE, MERGE_CTES) + "\nSELECT * FROM dp"
DETECT_CHANGES_SQL = _with(FEED_CTES, TYPED_LOADABLE, MERGE_CTES) + f"""
SELECT t.CustomerKey, t.CustomerID, {_changed_list(CUST_ATTRS)} AS changed_columns
FROM star_customers t JOIN opc s USING (CustomerID) WHERE {_differs(CUST_ATTRS)}"""
DETECT_PRODUCT_CHANGES_SQL = _with(FEED_CTES, TYPED_LOADABLE, MERGE_CTES) + f"""
SELECT t.ProductKey, t.ProductID, {_changed_list(PROD_ATTRS)} AS changed_columns
FROM star_products t JOIN fv s USING (ProductID) WHERE {_differs(PROD_ATTRS)}"""
ASSIGN_SURROGATE_KEYS_SQL = _with(FEED_CTES, TYPED_LOADABLE, MERGE_CTES) + """
SELECT CustomerID, CAST(CustomerKey AS BIGINT) AS CustomerKey FROM cust_changes WHERE chg = 'inserted'"""
MERGE_CUSTOMERS_SQL = _with(FEED_CTES, TYPED_LOADABLE, MERGE_CTES) + "\nSELECT * FROM mc"
MERGE_PRODUCTS_SQL = _with(FEED_CTES, TYPED_LOADABLE, MERGE_CTES) + "\nSELECT * FROM mp"
MERGE_PRODUCTS_ALL_VARIANTS_SQL = _with(FEED_CTES, TYPED_LOADABLE, MERGE_CTES, f"""
hits AS (SELECT t.ProductKey, count(s.ProductID) AS n, min(s.Category) AS Category,
                min(s.SubCategory) AS SubCategory, min(s.ProductName) AS ProductName,
                min(s.Category IS NULL) AS cat_null, min(s.SubCategory IS NULL) AS sub_null
         FROM star_products t JOIN dp s ON s.ProductID = t.ProductID AND ({_differs(PROD_ATTRS)})
         GROUP BY t.ProductKey)""") + f"""
SELECT t.ProductKey, t.ProductID,
       {', '.join(f'CASE WHEN h.n = 1 THEN h.{a} ELSE t.{a} END AS {a}' for a in PROD_ATTRS)}
FROM star_products t LEFT JOIN hits h USING (ProductKey)
UNION ALL
SELECT (SELECT coalesce(max(ProductKey), 0) FROM star_products)
         + row_number() OVER (ORDER BY s.ProductID, s.Category NULLS LAST, s.SubCategory NULLS LAST,
                              s.ProductName NULLS LAST), s.ProductID, s.Category, s.SubCategory,
       s.ProductName
FROM dp s WHERE NOT EXISTS (SELECT 1 FROM star_products t WHERE t.ProductID = s.ProductID)"""

RESOLVE_KEYS_SQL = _with(FEED_CTES, TYPED_LOADABLE) + f"""
SELECT b.OrderID, c.DateKEY AS OrderDateKey, m.CustomerKey, p.ProductKey, b.Sales, b.Quantity,
       b.Discount, b.Profit
FROM typed_b b JOIN star_products p USING (ProductID) JOIN star_customers m USING (CustomerID)
JOIN cal c ON b.OrderDate = c.FullDate"""
MERGE_FACTS_SQL = _with(FEED_CTES, TYPED_LOADABLE, MERGE_CTES) + f"""
SELECT {FACT_COLS} FROM star_facts UNION ALL SELECT {FACT_COLS} FROM new_facts"""
IGNORED_CORRECTIONS_SQL = _with(FEED_CTES, TYPED_LOADABLE, MERGE_CTES) + """
SELECT f.OrderID, f.ProductKey,
       f.OrderDateKey AS stored_OrderDateKey, r.OrderDateKey AS incoming_OrderDateKey,
       f.Sales AS stored_Sales, r.Sales AS incoming_Sales,
       f.Quantity AS stored_Quantity, r.Quantity AS incoming_Quantity,
       f.Discount AS stored_Discount, r.Discount AS incoming_Discount,
       f.Profit AS stored_Profit, r.Profit AS incoming_Profit
FROM star_facts f JOIN resolved r ON f.OrderID = r.OrderID AND f.ProductKey = r.ProductKey
WHERE f.OrderDateKey IS DISTINCT FROM r.OrderDateKey OR f.Sales IS DISTINCT FROM r.Sales
   OR f.Quantity IS DISTINCT FROM r.Quantity OR f.Discount IS DISTINCT FROM r.Discount
   OR f.Profit IS DISTINCT FROM r.Profit"""
AUDIT_AFTER_MERGE = """
SELECT 'DimCustomers' AS TableName, CAST(count(*) AS BIGINT) AS Cnt FROM mc
UNION ALL SELECT 'DimProducts', count(*) FROM mp
UNION ALL SELECT 'DimDates', count(*) FROM cal
UNION ALL SELECT 'FactOrders', (SELECT count(*) FROM star_facts) + (SELECT count(*) FROM new_facts)"""
LOAD_STAR_SQL = _with(FEED_CTES, TYPED_LOADABLE, MERGE_CTES) + AUDIT_AFTER_MERGE
RUN_ETL_SQL = LOAD_STAR_SQL
MERGE_CHANGE_COUNTS_SQL = _with(FEED_CTES, TYPED_LOADABLE, MERGE_CTES, """
matched AS (SELECT count(*) AS n FROM star_facts f WHERE EXISTS (
  SELECT 1 FROM resolved r WHERE r.OrderID = f.OrderID AND r.ProductKey = f.ProductKey))""") + """
SELECT 'DimCustomers' AS TableName,
       count(*) FILTER (WHERE chg = 'inserted') AS inserted, count(*) FILTER (WHERE chg = 'updated') AS updated,
       count(*) FILTER (WHERE chg = 'unchanged') AS unchanged,
       count(*) FILTER (WHERE chg = 'target_only') AS target_only, count(*) AS final_rows
FROM cust_changes
UNION ALL
SELECT 'DimProducts', count(*) FILTER (WHERE chg = 'inserted'), count(*) FILTER (WHERE chg = 'updated'),
       count(*) FILTER (WHERE chg = 'unchanged'), count(*) FILTER (WHERE chg = 'target_only'), count(*)
FROM prod_changes
UNION ALL
SELECT 'FactOrders', (SELECT count(*) FROM new_facts), 0, (SELECT n FROM matched),
       (SELECT count(*) FROM star_facts) - (SELECT n FROM matched),
       (SELECT count(*) FROM star_facts) + (SELECT count(*) FROM new_facts)"""

STAR_CTES = """
cal AS (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS DateKEY, CAST(d AS DATE) AS FullDate,
               CAST(day(d) AS INTEGER) AS Day, CAST(month(d) AS INTEGER) AS Month,
               strftime(d, '%B') AS MonthName, CAST(quarter(d) AS INTEGER) AS Quarter,
               CAST(year(d) AS INTEGER) AS Year
        FROM generate_series(DATE '2014-01-04', DATE '2017-12-30', INTERVAL 1 DAY) t(d))"""

DATE_SPINE_SQL = _with(STAR_CTES) + "\nSELECT FullDate FROM cal"
CALENDAR_ATTRIBUTES_SQL = _with(STAR_CTES) + "\nSELECT * FROM cal"
SEED_CALENDAR_SQL = CALENDAR_ATTRIBUTES_SQL
FACT_PREVIEW_SQL = f"SELECT {FACT_COLS} FROM star_facts ORDER BY OrderID, ProductKey LIMIT 10"
TABLE_COUNT_SQL = "SELECT 'FactOrders' AS TableName, CAST(count(*) AS BIGINT) AS Cnt FROM star_facts"
LOAD_AUDIT_SQL = """
SELECT 'DimCustomers' AS TableName, CAST(count(*) AS BIGINT) AS Cnt FROM star_customers
UNION ALL SELECT 'DimProducts', count(*) FROM star_products
UNION ALL SELECT 'DimDates', 1457
UNION ALL SELECT 'FactOrders', count(*) FROM star_facts"""
STAR_PERSIST_SQL = f"SELECT {FACT_COLS} FROM star_facts"
FACT_LAYOUT_SQL = STAR_PERSIST_SQL
FACT_SLICE_SQL = (f"SELECT {FACT_COLS} FROM star_facts WHERE CustomerKey = 1 "
                  "AND OrderDateKey BETWEEN 20150101 AND 20161231")
CHECK_UNIQUE_SQL = """
SELECT 'star_customers' AS table_name, CAST(CustomerKey AS VARCHAR) AS key_value, count(*) AS occurrences
FROM star_customers GROUP BY CustomerKey HAVING count(*) > 1
UNION ALL
SELECT 'star_products', CAST(ProductKey AS VARCHAR), count(*) FROM star_products
GROUP BY ProductKey HAVING count(*) > 1
UNION ALL
SELECT 'star_facts', concat_ws('|', OrderID, CAST(ProductKey AS VARCHAR)), count(*) FROM star_facts
GROUP BY OrderID, ProductKey HAVING count(*) > 1"""
CHECK_FOREIGN_KEYS_SQL = _with(STAR_CTES) + """
SELECT 'CustomerKey' AS key_name, CAST(CustomerKey AS BIGINT) AS key_value, count(*) AS fact_rows
FROM star_facts f WHERE CustomerKey IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM star_customers c WHERE c.CustomerKey = f.CustomerKey) GROUP BY 1, 2
UNION ALL
SELECT 'ProductKey', CAST(ProductKey AS BIGINT), count(*) FROM star_facts f WHERE ProductKey IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM star_products p WHERE p.ProductKey = f.ProductKey) GROUP BY 1, 2
UNION ALL
SELECT 'OrderDateKey', CAST(OrderDateKey AS BIGINT), count(*) FROM star_facts f
WHERE OrderDateKey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cal WHERE cal.DateKEY = f.OrderDateKey)
GROUP BY 1, 2"""

MEASURES = ("CAST(sum(Sales) AS DECIMAL(20,2)) AS total_sales, "
            "CAST(sum(Profit) AS DECIMAL(20,2)) AS total_profit, "
            "CAST(sum(Quantity) AS BIGINT) AS total_quantity, "
            "count(DISTINCT OrderID) AS order_count, "
            "CASE WHEN sum(Sales) <> 0 THEN CAST(sum(Profit) AS DOUBLE) / CAST(sum(Sales) AS DOUBLE) END "
            "AS profit_margin")

KPI_SUMMARY_SQL = f"""
SELECT {MEASURES}, count(DISTINCT CustomerKey) AS customer_count,
       avg(CAST(Discount AS DOUBLE)) AS avg_discount
FROM star_facts"""
SALES_PROFIT_ANALYSIS_SQL = _with(STAR_CTES) + f"""
SELECT c.Year, c.Quarter, c.Month, c.MonthName, p.Category, {MEASURES}
FROM star_facts f JOIN star_products p USING (ProductKey) JOIN cal c ON f.OrderDateKey = c.DateKEY
GROUP BY c.Year, c.Quarter, c.Month, c.MonthName, p.Category"""
CUSTOMER_ANALYSIS_SQL = f"""
WITH t AS (SELECT CustomerKey, {MEASURES} FROM star_facts GROUP BY CustomerKey)
SELECT t.CustomerKey, c.CustomerID, c.CustomerName, c.Segment, total_sales, total_profit,
       total_quantity, order_count, profit_margin,
       CAST(rank() OVER (PARTITION BY c.Segment ORDER BY total_sales DESC) AS INTEGER) AS sales_rank
FROM t JOIN star_customers c USING (CustomerKey)"""
PRODUCT_ANALYSIS_SQL = f"""
WITH t AS (SELECT ProductKey, {MEASURES} FROM star_facts GROUP BY ProductKey)
SELECT t.ProductKey, p.ProductID, p.ProductName, p.Category, p.SubCategory, total_sales,
       total_profit, total_quantity, order_count, profit_margin,
       CAST(rank() OVER (PARTITION BY p.Category ORDER BY total_profit DESC) AS INTEGER) AS profit_rank
FROM t JOIN star_products p USING (ProductKey)"""
GEOGRAPHIC_DISTRIBUTION_SQL = f"""
SELECT c.Country, c.Region, c.StateName, c.City,
       CAST(grouping(c.Country) + grouping(c.Region) + grouping(c.StateName) + grouping(c.City)
            AS INTEGER) AS level, {MEASURES}
FROM star_facts f JOIN star_customers c USING (CustomerKey)
GROUP BY ROLLUP (c.Country, c.Region, c.StateName, c.City)"""
SALES_YEAR_OVER_YEAR_SQL = _with(STAR_CTES, """
y AS (SELECT c.Year, p.Category, CAST(sum(f.Sales) AS DECIMAL(20,2)) AS total_sales
      FROM star_facts f JOIN star_products p USING (ProductKey) JOIN cal c ON f.OrderDateKey = c.DateKEY
      GROUP BY c.Year, p.Category)""") + """
SELECT a.Year, a.Category, a.total_sales, b.total_sales AS prev_sales,
       CASE WHEN b.total_sales <> 0 THEN CAST(a.total_sales - b.total_sales AS DOUBLE)
            / CAST(b.total_sales AS DOUBLE) END AS growth
FROM y a LEFT JOIN y b ON b.Year = a.Year - 1 AND b.Category IS NOT DISTINCT FROM a.Category"""
CUMULATIVE_MONTHLY_SALES_SQL = _with(STAR_CTES, """
m AS (SELECT c.Year, c.Month, CAST(sum(f.Sales) AS DECIMAL(20,2)) AS total_sales
      FROM star_facts f JOIN cal c ON f.OrderDateKey = c.DateKEY GROUP BY c.Year, c.Month)""") + """
SELECT Year, Month, total_sales,
       CAST(sum(total_sales) OVER (PARTITION BY Year ORDER BY Month) AS DECIMAL(20,2)) AS ytd_sales
FROM m"""
SEGMENT_CATEGORY_PIVOT_SQL = """
SELECT c.Segment,
       CAST(sum(f.Sales) FILTER (WHERE p.Category = 'Furniture') AS DECIMAL(20,2)) AS Furniture,
       CAST(sum(f.Sales) FILTER (WHERE p.Category = 'Office Supplies') AS DECIMAL(20,2)) AS OfficeSupplies,
       CAST(sum(f.Sales) FILTER (WHERE p.Category = 'Technology') AS DECIMAL(20,2)) AS Technology
FROM star_facts f JOIN star_customers c USING (CustomerKey) JOIN star_products p USING (ProductKey)
GROUP BY c.Segment"""
TOP_N_CUSTOMERS_SQL = """
WITH t AS (SELECT f.CustomerKey, c.CustomerID, c.CustomerName,
                  CAST(sum(f.Sales) AS DECIMAL(20,2)) AS total_sales
           FROM star_facts f JOIN star_customers c USING (CustomerKey)
           GROUP BY f.CustomerKey, c.CustomerID, c.CustomerName),
r AS (SELECT CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS sales_rank, * FROM t)
SELECT sales_rank, CustomerKey, CustomerID, CustomerName, total_sales FROM r WHERE sales_rank <= 10"""
ORDER_TOTALS_SQL = """
SELECT OrderID, min(OrderDateKey) AS order_date_key, count(*) AS line_count,
       CAST(sum(Sales) AS DECIMAL(20,2)) AS total_sales, CAST(sum(Profit) AS DECIMAL(20,2)) AS total_profit,
       CAST(sum(Quantity) AS BIGINT) AS total_quantity
FROM star_facts GROUP BY OrderID"""
NEW_CUSTOMERS_BY_MONTH_SQL = """
WITH f AS (SELECT CustomerKey, min(OrderDateKey) AS k FROM star_facts GROUP BY CustomerKey)
SELECT CAST(k // 10000 AS INTEGER) AS Year, CAST((k // 100) % 100 AS INTEGER) AS Month,
       count(*) AS new_customers
FROM f GROUP BY 1, 2"""
DISCOUNT_PROFIT_REGRESSION_SQL = """
WITH x AS (SELECT p.Category, CAST(f.Discount AS DOUBLE) AS x,
                  CAST(f.Profit AS DOUBLE) / CAST(f.Sales AS DOUBLE) AS y
           FROM star_facts f JOIN star_products p USING (ProductKey) WHERE f.Sales <> 0),
m AS (SELECT Category, count(*) AS n, avg(x) AS mx, avg(y) AS my, var_pop(x) AS vx, var_pop(y) AS vy,
             covar_pop(x, y) AS cxy FROM x GROUP BY Category)
SELECT Category, n, CASE WHEN vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
       CASE WHEN vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM m"""

REPEATED_RAW_ROWS_SQL = """
SELECT RawID, BatchID, count(*) AS copies FROM order_feed
GROUP BY ALL HAVING count(*) > 1""".replace(
    "GROUP BY ALL", "GROUP BY RawID, OrderID, OrderDate, ShipDate, ShipMode, CustomerID, CustomerName, "
    "Segment, Country, City, StateName, PostalCode, Region, ProductID, Category, SubCategory, "
    "ProductName, Sales, Quantity, Discount, Profit, BatchID, ArrivedAt")
CROSS_BATCH_DUPLICATES_SQL = f"""
SELECT {_t('OrderID')} AS OrderID, {_t('ProductID')} AS ProductID,
       count(DISTINCT BatchID) AS batch_count, min(BatchID) AS first_batch, max(BatchID) AS last_batch,
       count(*) AS row_count, count(DISTINCT {_t('Quantity')}) AS quantity_variants
FROM order_feed WHERE OrderID IS NOT NULL AND ProductID IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT BatchID) >= 2"""
LATE_LINES_BY_BATCH_SQL = f"""
WITH d AS (SELECT BatchID, {_date('OrderDate')} AS od, CAST(ArrivedAt AS DATE) AS ad FROM order_feed)
SELECT BatchID, count(*) AS raw_rows, count(od) AS dated_rows,
       count(*) FILTER (WHERE date_diff('day', od, ad) >= 30) AS late_rows,
       CAST(max(date_diff('day', od, ad)) AS INTEGER) AS max_lag_days
FROM d GROUP BY BatchID"""
ERROR_SUMMARY_SQL = f"""
WITH c AS (SELECT BatchID, {REASON} AS Reason FROM ({cleaned_select('order_feed', 'BatchID')})),
n AS (SELECT BatchID, count(*) AS batch_rows FROM c GROUP BY BatchID)
SELECT c.BatchID, c.Reason, count(*) AS error_count, n.batch_rows,
       CAST(count(*) AS DOUBLE) / n.batch_rows AS error_share
FROM c JOIN n USING (BatchID) WHERE c.Reason IS NOT NULL GROUP BY c.BatchID, c.Reason, n.batch_rows"""
ROW_CONSERVATION_SQL = _with(FEED_CTES) + f"""
SELECT c.BatchID, count(*) AS raw_rows,
       coalesce((SELECT count(*) FROM typed_all t WHERE t.BatchID = c.BatchID), 0) AS typed_rows,
       count(*) FILTER (WHERE NOT {VALID}) AS error_rows,
       count(*) FILTER (WHERE {VALID})
         - coalesce((SELECT count(*) FROM typed_all t WHERE t.BatchID = c.BatchID), 0) AS valid_losers
FROM cleaned c GROUP BY c.BatchID"""
PRODUCT_VARIANTS_SQL = f"""
WITH c AS ({CLEAN_FEED}),
v AS (SELECT ProductID, Category, SubCategory, ProductName, count(*) AS n FROM c
      WHERE ProductID IS NOT NULL GROUP BY ALL)
SELECT ProductID, count(*) AS variant_count, sum(n) AS line_count FROM v
GROUP BY ProductID HAVING count(*) >= 2"""
CALENDAR_MISSES_SQL = _with(FEED_CTES) + """
SELECT BatchID, OrderID, ProductID, OrderDate FROM typed_all
WHERE OrderDate < DATE '2014-01-04' OR OrderDate > DATE '2017-12-30'"""


WHOLLY_QUOTED = """regexp_full_match(f, '(?s)"(?:[^"]|"")*"')"""


def _lines_cte(quoted: bool, unquote: bool = True) -> str:
    line = r"regexp_replace(Line, '\r$', '')"
    tokens = f"string_split({line}, ',')"
    if quoted:
        tokens = f"""regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*(?:"[^,]*)?|[^,]*)', 1)"""
    if quoted and unquote:
        tokens = f"""list_transform({tokens}, lambda f: CASE WHEN {WHOLLY_QUOTED} THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END)"""
    return (f"recs AS (SELECT FileName, LineNo, {tokens} AS t FROM feed_lines "
            f"WHERE LineNo <> 1 AND {line} <> '')")


def _ingest_select() -> str:
    names = ["RawID", *RAW]
    cols = [f"nullif(t[{i + 1}], '') AS {n}" for i, n in enumerate(names[:-1])]
    cols.append("nullif(CASE WHEN len(t) >= 21 THEN array_to_string(t[21:], ',') END, '') AS Profit")
    return "SELECT FileName, LineNo, " + ", ".join(cols) + " FROM recs"


CSV_INGEST_SQL = _with(_lines_cte(True)) + "\n" + _ingest_select()
CSV_INGEST_UNQUOTED_SQL = _with(_lines_cte(False)) + "\n" + _ingest_select()
CSV_STRAY_QUOTES_SQL = _with(_lines_cte(True, unquote=False)) + f"""
SELECT FileName, LineNo, CAST(position AS INTEGER) AS position, f AS value
FROM (SELECT FileName, LineNo, unnest(range(1, len(t) + 1)) AS position, unnest(t) AS f FROM recs)
WHERE contains(f, '"') AND NOT {WHOLLY_QUOTED}"""
CSV_MALFORMED_LINES_SQL = _with(_lines_cte(True)) + """
SELECT FileName, LineNo, CAST(len(t) AS INTEGER) AS field_count FROM recs WHERE len(t) <> 21"""

# The flagship: the whole feed as one batch into an empty star.
MONTHLY_SALES_BY_CATEGORY_SQL = _with(f"""
cleaned AS ({CLEAN_FEED}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY OrderID, ProductID ORDER BY {RANK}) AS rn
           FROM cleaned),
typed AS (SELECT * FROM ranked WHERE rn = 1 AND {VALID}),
dp AS (SELECT DISTINCT ProductID, Category, SubCategory, ProductName FROM typed),
fv AS ({_first_by('dp', 'ProductID', PROD_ATTRS)})""", STAR_CTES) + f"""
SELECT c.Year, c.Quarter, c.Month, c.MonthName, p.Category, {MEASURES}
FROM typed t JOIN fv p USING (ProductID) JOIN cal c ON t.OrderDate = c.FullDate
GROUP BY c.Year, c.Quarter, c.Month, c.MonthName, p.Category"""

# Whole-feed ingest: the best version of each line over all batches, kept when
# valid and within the typed table's NULL and width rules.
STREAM_WINNERS = f"""
cleaned AS ({CLEAN_FEED.replace('SELECT RawID,', 'SELECT RawID, ArrivedAt,')}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY OrderID, ProductID ORDER BY {RANK}) AS rn
           FROM cleaned),
final AS (SELECT {TYPED_LIST} FROM ranked WHERE rn = 1 AND {VALID} AND NOT ({CHECK_BAD}))"""
STREAM_INGEST_TYPED_SQL = _with(STREAM_WINNERS) + f"\nSELECT {TYPED_LIST} FROM final"
STREAM_DAILY_SALES_SQL = _with(STREAM_WINNERS) + """
SELECT OrderDate, count(*) AS line_count, CAST(sum(Sales) AS DECIMAL(20,2)) AS total_sales,
       CAST(sum(Profit) AS DECIMAL(20,2)) AS total_profit
FROM final GROUP BY OrderDate"""
STREAM_REJECT_COUNTS_SQL = f"""
WITH c AS ({cleaned_select('order_feed', 'ArrivedAt')})
SELECT CAST(ArrivedAt AS DATE) AS arrival_date, {REASON} AS Reason, count(*) AS error_count
FROM c WHERE {REASON} IS NOT NULL GROUP BY 1, 2"""

STREAM_QUARANTINE_SQL = _with(STREAM_WINNERS.replace("RawID, ArrivedAt,", "RawID, BatchID, ArrivedAt,")) + f"""
SELECT RawID, BatchID, {TYPED_LIST}, list_filter([{', '.join(
    f"CASE WHEN {' OR '.join(([c + ' IS NULL'] if c in NOT_NULL else []) + ([f'length({c}) > {WIDTHS[c]}'] if c in WIDTHS else []))} THEN '{c}' END"
    for c in TYPED if c in NOT_NULL or c in WIDTHS)}], lambda x: x IS NOT NULL) AS failed_columns
FROM ranked WHERE rn = 1 AND {VALID} AND ({CHECK_BAD})"""
DELIVERY_TIMES_SQL = _with(STREAM_WINNERS) + """
SELECT CAST(year(OrderDate) AS INTEGER) AS Year, CAST(month(OrderDate) AS INTEGER) AS Month, ShipMode, count(*) AS line_count,
       avg(ShipDate - OrderDate) AS avg_days, quantile_disc(CAST(ShipDate - OrderDate AS INTEGER), 0.9) AS p90_days,
       count(*) FILTER (ShipDate < OrderDate) AS early_lines
FROM final GROUP BY 1, 2, 3"""
CUSTOMER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT CustomerKey, OrderDateKey // 10000 * 12 + OrderDateKey // 100 % 100 - 1 AS m FROM star_facts),
c AS (SELECT CustomerKey, min(m) AS c FROM m GROUP BY CustomerKey),
s AS (SELECT c, count(*) AS n FROM c GROUP BY c)
SELECT c // 12 AS cohort_year, c % 12 + 1 AS cohort_month, m - c AS months_since, count(*) AS active_customers, n AS cohort_size,
       count(*) / n AS retention
FROM m JOIN c USING (CustomerKey) JOIN s USING (c) GROUP BY c, m, n"""
CUSTOMER_RFM_SQL = """
WITH t AS (SELECT CustomerKey, max(OrderDateKey) AS last_order, count(DISTINCT OrderID) AS order_count,
                  CAST(sum(Sales) AS DECIMAL(20,2)) AS total_sales FROM star_facts GROUP BY CustomerKey)
SELECT *, """ + ", ".join(
    f"CAST(1 + 5 * (rank() OVER (ORDER BY {value}) - 1) // (SELECT count(*) FROM t) AS INTEGER) AS {score}"
    for score, value in [("recency_score", "last_order"), ("frequency_score", "order_count"), ("monetary_score", "total_sales")]) + " FROM t"
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT OrderID, ProductID FROM star_facts JOIN star_products USING (ProductKey)),
n AS (SELECT ProductID, count(*) AS n FROM b GROUP BY ProductID)
SELECT x.ProductID AS product_a, y.ProductID AS product_b, count(*) AS orders_together, nx.n AS orders_a, ny.n AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT OrderID) FROM b) / (nx.n::DOUBLE * ny.n) AS lift
FROM b x JOIN b y ON x.OrderID = y.OrderID AND x.ProductID < y.ProductID
JOIN n nx ON nx.ProductID = x.ProductID JOIN n ny ON ny.ProductID = y.ProductID GROUP BY x.ProductID, y.ProductID, nx.n, ny.n"""
MISREAD_DATES_SQL = f"""
WITH d AS (SELECT RawID, BatchID, {_date('OrderDate')} AS OrderDate, {_date('ShipDate')} AS ShipDate,
                  CASE WHEN regexp_full_match({_t('OrderDate')}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                       THEN try_strptime({_t('OrderDate')}, '%d/%m/%Y')::DATE END AS day_first_date FROM order_feed)
SELECT * FROM d WHERE OrderDate > ShipDate AND day_first_date <= ShipDate"""

# Batch-by-batch loads stated set-wise over the loadable batches.
_SEQ_CTES = f"""
typed_ok AS (SELECT t.* FROM typed_all t JOIN batch_ok o USING (BatchID) WHERE o.ok),
opc_b AS (SELECT BatchID, CustomerID, {', '.join(CUST_ATTRS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY BatchID, CustomerID ORDER BY
    {', '.join(a + ' ASC NULLS LAST' for a in CUST_ATTRS)}) AS r FROM typed_ok) WHERE r = 1),
dp_b AS (SELECT DISTINCT BatchID, ProductID, {', '.join(PROD_ATTRS)} FROM typed_ok),
fv_b AS (SELECT BatchID, ProductID, {', '.join(PROD_ATTRS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY BatchID, ProductID ORDER BY
    {', '.join(a + ' ASC NULLS LAST' for a in PROD_ATTRS)}) AS r FROM dp_b) WHERE r = 1)"""


def _seq_keys(base_c: str, base_p: str) -> str:
    return f"""
new_c AS (SELECT CustomerID, min(BatchID) AS fb FROM opc_b
          WHERE CustomerID NOT IN (SELECT CustomerID FROM {base_c}) GROUP BY CustomerID),
keys_c AS (SELECT CustomerKey, CustomerID FROM {base_c}
           UNION ALL SELECT (SELECT coalesce(max(CustomerKey), 0) FROM {base_c})
                            + row_number() OVER (ORDER BY fb, CustomerID), CustomerID FROM new_c),
new_p AS (SELECT ProductID, min(BatchID) AS fb FROM fv_b
          WHERE ProductID NOT IN (SELECT ProductID FROM {base_p}) GROUP BY ProductID),
keys_p AS (SELECT ProductKey, ProductID FROM {base_p}
           UNION ALL SELECT (SELECT coalesce(max(ProductKey), 0) FROM {base_p})
                            + row_number() OVER (ORDER BY fb, ProductID), ProductID FROM new_p)"""


_LOADED_CTES = _seq_keys("star_customers", "star_products") + f""",
res AS (SELECT b.BatchID, b.OrderID, c.DateKEY AS OrderDateKey, k.CustomerKey, p.ProductKey,
               b.Sales, b.Quantity, b.Discount, b.Profit
        FROM typed_ok b JOIN keys_p p USING (ProductID) JOIN keys_c k USING (CustomerID)
        JOIN cal c ON b.OrderDate = c.FullDate),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY OrderID, ProductKey
                                                      ORDER BY BatchID) AS r FROM res) WHERE r = 1),
loaded AS (SELECT {FACT_COLS} FROM star_facts
           UNION ALL
           SELECT {FACT_COLS} FROM firsts f WHERE NOT EXISTS (
             SELECT 1 FROM star_facts s WHERE s.OrderID = f.OrderID AND s.ProductKey = f.ProductKey))"""
INCREMENTAL_BATCH_LOAD_SQL = _with(FEED_CTES, _SEQ_CTES, _LOADED_CTES) + f"\nSELECT {FACT_COLS} FROM loaded"

# Work on the star after all batches.
DASHBOARD_REFRESH_SQL = _with(FEED_CTES, _SEQ_CTES, _LOADED_CTES, f"""
steps AS (SELECT b, row_number() OVER (ORDER BY b) AS n FROM (SELECT BatchID AS b FROM batch_ok WHERE ok UNION ALL SELECT 0)),
lines AS (SELECT *, 0 AS since FROM star_facts UNION ALL BY NAME
          SELECT {FACT_COLS}, BatchID AS since FROM firsts
          WHERE (OrderID, ProductKey) NOT IN (SELECT (OrderID, ProductKey) FROM star_facts)),
variants AS (SELECT ProductKey, {', '.join(PROD_ATTRS)}, 0 AS b FROM star_products
             UNION ALL SELECT ProductKey, {', '.join(PROD_ATTRS)}, BatchID FROM fv_b JOIN keys_p USING (ProductID)),
kinds AS (SELECT ProductKey, Category, b AS since, lead(b) OVER (PARTITION BY ProductKey ORDER BY b) AS until FROM (
  SELECT *, [{', '.join(f"coalesce({a}, '')" for a in PROD_ATTRS)}] AS v FROM variants
  QUALIFY lag(v) OVER (PARTITION BY ProductKey ORDER BY b) IS DISTINCT FROM v)),
tables AS (SELECT b, n, Year, Quarter, Month, MonthName, Category, {MEASURES}
           FROM steps JOIN lines l ON l.since <= b JOIN kinds k ON k.ProductKey = l.ProductKey AND k.since <= b AND coalesce(k.until > b, true)
           JOIN cal ON DateKEY = OrderDateKey GROUP BY ALL),
marked AS (SELECT *, lag((n + 1, total_sales, total_profit, total_quantity, order_count)) OVER (PARTITION BY Year, Month, Category ORDER BY n)
                     IS DISTINCT FROM (n, total_sales, total_profit, total_quantity, order_count) AS changed FROM tables)""") + """
SELECT Year, Quarter, Month, MonthName, Category, total_sales, total_profit, total_quantity, order_count, profit_margin, last_batch
FROM marked JOIN (SELECT Year, Month, Category AS c, nullif(max(b) FILTER (changed), 0) AS last_batch FROM marked GROUP BY ALL) m USING (Year, Month)
WHERE Category IS NOT DISTINCT FROM c AND n = (SELECT max(n) FROM steps)"""
BACKFILL_MISSED_ORDERS_SQL = _with(FEED_CTES, _SEQ_CTES, _LOADED_CTES) + f"""
SELECT {FACT_COLS} FROM (
  SELECT *, CAST(strftime(OrderDate, '%Y%m%d') AS INTEGER) AS OrderDateKey
  FROM typed_ok JOIN keys_p USING (ProductID) JOIN keys_c USING (CustomerID)
  WHERE OrderDate NOT BETWEEN DATE '2014-01-04' AND DATE '2017-12-30'
  QUALIFY row_number() OVER (PARTITION BY OrderID, ProductKey ORDER BY BatchID) = 1) m
WHERE NOT EXISTS (SELECT 1 FROM loaded f WHERE f.OrderID = m.OrderID AND f.ProductKey = m.ProductKey)"""
_READABLE = "SELECT *, Discount AS raw_discount FROM order_feed JOIN batch_ok USING (BatchID) WHERE ok"
for _c in ["OrderDate", "ShipDate"]:
    _READABLE = f"SELECT * REPLACE (regexp_replace({_t(_c)}, '/([0-9][0-9])$', '/20\\1') AS {_c}) FROM ({_READABLE})"
for _c in ["Sales", "Profit"]:
    _READABLE = f"SELECT * REPLACE (regexp_replace({_t(_c)}, '^[$]', '') AS {_c}) FROM ({_READABLE})"
_READABLE = f"SELECT * REPLACE (regexp_replace(trim(replace(Quantity, ',', ''), ' '), '[.]0+$', '') AS Quantity) FROM ({_READABLE})"
REPAIR_REJECTS_SQL = _with(FEED_CTES, _SEQ_CTES, _LOADED_CTES, f"""
readable AS (SELECT * REPLACE (CASE WHEN regexp_full_match({_t('raw_discount')}, '{DEC} *%')
                                    THEN CAST(TRY_CAST(rtrim({_t('raw_discount')}, ' %') AS DECIMAL(5,2)) * 0.01 AS DECIMAL(5,2))
                                    ELSE Discount END AS Discount)
             FROM ({cleaned_select(f'({_READABLE})', 'RawID, BatchID, raw_discount')})),
best AS (SELECT * FROM readable QUALIFY row_number() OVER (PARTITION BY BatchID, OrderID, ProductID ORDER BY {RANK}) = 1)""") + f"""
SELECT BatchID, OrderID, ProductID, CustomerID, OrderDate, Sales, Quantity, Discount, Profit FROM best b
WHERE {VALID} AND NOT ({CHECK_BAD}) AND OrderDate BETWEEN DATE '2014-01-04' AND DATE '2017-12-30'
  AND NOT EXISTS (SELECT 1 FROM loaded f JOIN keys_p p USING (ProductKey) WHERE f.OrderID = b.OrderID AND p.ProductID = b.ProductID)
QUALIFY row_number() OVER (PARTITION BY OrderID, ProductID ORDER BY BatchID) = 1"""
UNIFY_CUSTOMERS_SQL = _with(FEED_CTES, _SEQ_CTES, _LOADED_CTES, """
ids AS (SELECT *, translate(CustomerID, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS id FROM keys_c),
kept AS (SELECT id, min(CustomerKey) AS kept_CustomerKey, min_by(CustomerID, CustomerKey) AS kept_CustomerID FROM ids GROUP BY id)""") + """
SELECT CustomerKey, CustomerID, kept_CustomerKey, kept_CustomerID, count(f.OrderID) AS moved_rows,
       CAST(coalesce(sum(f.Sales), 0) AS DECIMAL(20,2)) AS moved_sales
FROM ids JOIN kept USING (id) LEFT JOIN loaded f USING (CustomerKey) WHERE CustomerKey <> kept_CustomerKey GROUP BY ALL"""

_FIRSTS = """
res AS (SELECT b.BatchID, b.OrderID, b.ProductID, p.ProductKey, b.Sales
        FROM typed_ok b JOIN keys_p p USING (ProductID) JOIN cal c ON b.OrderDate = c.FullDate),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY OrderID, ProductKey ORDER BY BatchID) AS r FROM res) f
           WHERE r = 1 AND NOT EXISTS (SELECT 1 FROM star_facts s WHERE s.OrderID = f.OrderID AND s.ProductKey = f.ProductKey)),
added AS (SELECT BatchID, OrderID, ProductID, count(*) AS n, sum(Sales) AS s FROM firsts GROUP BY ALL)"""
LOAD_RECONCILIATION_SQL = _with(FEED_CTES, _SEQ_CTES, _seq_keys("star_customers", "star_products"), _FIRSTS) + """
SELECT BatchID, CASE WHEN NOT ok THEN 'batch rejected'
                     WHEN OrderDate NOT BETWEEN DATE '2014-01-04' AND DATE '2017-12-30' THEN 'outside calendar'
                     WHEN a.n > 0 THEN 'inserted' ELSE 'already loaded' END AS outcome,
       count(*) AS line_count, CAST(sum(t.Sales) AS DECIMAL(20,2)) AS line_sales,
       CAST(coalesce(sum(a.n), 0) AS BIGINT) AS fact_rows, CAST(coalesce(sum(a.s), 0) AS DECIMAL(20,2)) AS fact_sales
FROM typed_all t JOIN batch_ok USING (BatchID) LEFT JOIN added a USING (BatchID, OrderID, ProductID)
GROUP BY ALL"""
ERROR_LOG_HISTORY_SQL = _with(FEED_CTES) + f"""
SELECT BatchID, max_at AS ErrorAt, 'RAW_TO_TYPED' AS ErrorStage, c.Reason, f.OrderID AS Source_orderID, f.ProductID AS Source_productID,
       concat_ws('|', {', '.join('f.' + c for c in TYPED)}) AS RAWROW
FROM (SELECT *, row_number() OVER () AS n FROM order_feed) f
JOIN (SELECT {REASON} AS Reason, n FROM ({cleaned_select('(SELECT *, row_number() OVER () AS n FROM order_feed)', 'n')})) c USING (n)
JOIN (SELECT BatchID, max(ArrivedAt) AS max_at FROM order_feed GROUP BY BatchID) USING (BatchID)
JOIN batch_ok USING (BatchID)
WHERE ok AND c.Reason IS NOT NULL"""
REJECTED_BATCHES_SQL = _with(FEED_CTES) + "\nSELECT * FROM (" + "\nUNION ALL ".join(
    f"SELECT BatchID, '{c}' AS column_name, "
    + (f"count(*) FILTER ({c} IS NULL)" if c in NOT_NULL else "0") + " AS null_count, "
    + (f"count(*) FILTER (length({c}) > {WIDTHS[c]})" if c in WIDTHS else "0") + " AS too_long FROM typed_all GROUP BY BatchID"
    for c in TYPED) + ")\nWHERE null_count > 0 OR too_long > 0"
RESTATE_FACTS_SQL = _with(FEED_CTES, _SEQ_CTES, """
latest AS (SELECT OrderID, ProductID, max_by(t, BatchID) AS v FROM typed_ok t
           WHERE OrderDate BETWEEN DATE '2014-01-04' AND DATE '2017-12-30' GROUP BY ALL),
v AS (SELECT OrderID, ProductKey, v FROM latest JOIN star_products USING (ProductID))""") + """
SELECT f.OrderID, CASE WHEN v IS NULL THEN f.OrderDateKey ELSE CAST(strftime(v.OrderDate, '%Y%m%d') AS INTEGER) END AS OrderDateKey,
       f.CustomerKey, f.ProductKey, CASE WHEN v IS NULL THEN f.Sales ELSE v.Sales END AS Sales,
       CASE WHEN v IS NULL THEN f.Quantity ELSE v.Quantity END AS Quantity,
       CASE WHEN v IS NULL THEN f.Discount ELSE v.Discount END AS Discount, CASE WHEN v IS NULL THEN f.Profit ELSE v.Profit END AS Profit
FROM star_facts f LEFT JOIN v USING (OrderID, ProductKey)"""

_EMPTY = ("empty_c AS (SELECT CAST(NULL AS BIGINT) AS CustomerKey, CAST(NULL AS VARCHAR) AS CustomerID "
          "WHERE false), empty_p AS (SELECT CAST(NULL AS BIGINT) AS ProductKey, "
          "CAST(NULL AS VARCHAR) AS ProductID WHERE false)")
_NORM = ", ".join(f"coalesce({a}, '')" for a in CUST_ATTRS)
CUSTOMER_HISTORY_SQL = _with(FEED_CTES, _SEQ_CTES, _seq_keys("star_customers", "star_products"), f"""
rows AS (SELECT CustomerKey, CustomerID, {', '.join(CUST_ATTRS)}, NULL AS BatchID FROM star_customers
         UNION ALL SELECT k.CustomerKey, o.CustomerID, {', '.join('o.' + a for a in CUST_ATTRS)}, o.BatchID FROM opc_b o JOIN keys_c k USING (CustomerID)),
seq AS (SELECT *, lag([{_NORM}]) OVER (PARTITION BY CustomerKey ORDER BY BatchID NULLS FIRST) AS prev FROM rows),
changes AS (SELECT * FROM seq WHERE prev IS NULL OR prev <> [{_NORM}])""") + f"""
SELECT CustomerKey, row_number() OVER w AS version, CustomerID, {', '.join(CUST_ATTRS)}, BatchID AS from_batch, lead(BatchID) OVER w AS to_batch
FROM changes WINDOW w AS (PARTITION BY CustomerKey ORDER BY BatchID NULLS FIRST)"""
REBUILD_STAR_FROM_FEED_SQL = _with(FEED_CTES, _SEQ_CTES, _EMPTY, _seq_keys("empty_c", "empty_p"), f"""
seq AS (SELECT *, lag([{_NORM}]) OVER (PARTITION BY CustomerID ORDER BY BatchID) AS prev
        FROM opc_b),
changes AS (SELECT * FROM seq WHERE prev IS NULL OR prev <> [{_NORM}]),
final_c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY BatchID DESC)
                           AS r FROM changes) WHERE r = 1)""") + f"""
SELECT CAST(k.CustomerKey AS BIGINT) AS CustomerKey, f.CustomerID, {', '.join('f.' + a for a in CUST_ATTRS)}
FROM final_c f JOIN keys_c k USING (CustomerID)"""

# Query name -> SQL. Approximate reports and the streaming star append have no
# single exact answer and so no entry here.
REFERENCE_SQL = {
    "trim_columns": TRIM_COLUMNS_SQL,
    "blank_to_null": BLANK_TO_NULL_SQL,
    "truncate_columns": TRUNCATE_COLUMNS_SQL,
    "normalize_dates": NORMALIZE_DATES_SQL,
    "type_money": TYPE_MONEY_SQL,
    "type_numbers": TYPE_NUMBERS_SQL,
    "fill_defaults": FILL_DEFAULTS_SQL,
    "normalize_discount": NORMALIZE_DISCOUNT_SQL,
    "require_fields": REQUIRE_FIELDS_SQL,
    "classify_errors": CLASSIFY_ERRORS_SQL,
    "serialize_raw": SERIALIZE_RAW_SQL,
    "dedup_latest": DEDUP_LATEST_SQL,
    "dedup_losers": DEDUP_LOSERS_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_lengths": CHECK_LENGTHS_SQL,
    "raw_to_typed": RAW_TO_TYPED_SQL,
    "error_log": ERROR_LOG_SQL,
    "staging_refresh": STAGING_REFRESH_SQL,
    "one_per_customer": ONE_PER_CUSTOMER_SQL,
    "distinct_products": DISTINCT_PRODUCTS_SQL,
    "detect_changes": DETECT_CHANGES_SQL,
    "detect_product_changes": DETECT_PRODUCT_CHANGES_SQL,
    "assign_surrogate_keys": ASSIGN_SURROGATE_KEYS_SQL,
    "merge_customers": MERGE_CUSTOMERS_SQL,
    "merge_products": MERGE_PRODUCTS_SQL,
    "merge_products_all_variants": MERGE_PRODUCTS_ALL_VARIANTS_SQL,
    "resolve_keys": RESOLVE_KEYS_SQL,
    "merge_facts": MERGE_FACTS_SQL,
    "ignored_corrections": IGNORED_CORRECTIONS_SQL,
    "load_star": LOAD_STAR_SQL,
    "run_etl": RUN_ETL_SQL,
    "merge_change_counts": MERGE_CHANGE_COUNTS_SQL,
    "date_spine": DATE_SPINE_SQL,
    "calendar_attributes": CALENDAR_ATTRIBUTES_SQL,
    "seed_calendar": SEED_CALENDAR_SQL,
    "fact_preview": FACT_PREVIEW_SQL,
    "table_count": TABLE_COUNT_SQL,
    "load_audit": LOAD_AUDIT_SQL,
    "star_persist": STAR_PERSIST_SQL,
    "fact_layout": FACT_LAYOUT_SQL,
    "fact_slice": FACT_SLICE_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "kpi_summary": KPI_SUMMARY_SQL,
    "sales_profit_analysis": SALES_PROFIT_ANALYSIS_SQL,
    "customer_analysis": CUSTOMER_ANALYSIS_SQL,
    "product_analysis": PRODUCT_ANALYSIS_SQL,
    "geographic_distribution": GEOGRAPHIC_DISTRIBUTION_SQL,
    "sales_year_over_year": SALES_YEAR_OVER_YEAR_SQL,
    "cumulative_monthly_sales": CUMULATIVE_MONTHLY_SALES_SQL,
    "segment_category_pivot": SEGMENT_CATEGORY_PIVOT_SQL,
    "top_n_customers": TOP_N_CUSTOMERS_SQL,
    "order_totals": ORDER_TOTALS_SQL,
    "new_customers_by_month": NEW_CUSTOMERS_BY_MONTH_SQL,
    "discount_profit_regression": DISCOUNT_PROFIT_REGRESSION_SQL,
    "repeated_raw_rows": REPEATED_RAW_ROWS_SQL,
    "cross_batch_duplicates": CROSS_BATCH_DUPLICATES_SQL,
    "late_lines_by_batch": LATE_LINES_BY_BATCH_SQL,
    "error_summary": ERROR_SUMMARY_SQL,
    "row_conservation": ROW_CONSERVATION_SQL,
    "product_variants": PRODUCT_VARIANTS_SQL,
    "calendar_misses": CALENDAR_MISSES_SQL,
    "csv_ingest": CSV_INGEST_SQL,
    "csv_ingest_unquoted": CSV_INGEST_UNQUOTED_SQL,
    "csv_stray_quotes": CSV_STRAY_QUOTES_SQL,
    "csv_malformed_lines": CSV_MALFORMED_LINES_SQL,
    "monthly_sales_by_category": MONTHLY_SALES_BY_CATEGORY_SQL,
    "stream_ingest_typed": STREAM_INGEST_TYPED_SQL,
    "stream_daily_sales": STREAM_DAILY_SALES_SQL,
    "stream_reject_counts": STREAM_REJECT_COUNTS_SQL,
    "load_reconciliation": LOAD_RECONCILIATION_SQL,
    "error_log_history": ERROR_LOG_HISTORY_SQL,
    "customer_history": CUSTOMER_HISTORY_SQL,
    "rejected_batches": REJECTED_BATCHES_SQL,
    "restate_facts": RESTATE_FACTS_SQL,
    "stream_quarantine": STREAM_QUARANTINE_SQL,
    "delivery_times": DELIVERY_TIMES_SQL,
    "customer_retention": CUSTOMER_RETENTION_SQL,
    "customer_rfm": CUSTOMER_RFM_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "misread_dates": MISREAD_DATES_SQL,
    "incremental_batch_load": INCREMENTAL_BATCH_LOAD_SQL,
    "dashboard_refresh": DASHBOARD_REFRESH_SQL,
    "backfill_missed_orders": BACKFILL_MISSED_ORDERS_SQL,
    "repair_rejects": REPAIR_REJECTS_SQL,
    "unify_customers": UNIFY_CUSTOMERS_SQL,
    "rebuild_star_from_feed": REBUILD_STAR_FROM_FEED_SQL,
}

# The newest batch whose typed rows pass the NULL and width checks (NULL when none does).
LOADABLE_BATCH_SQL = _with(FEED_CTES) + "\nSELECT loadable FROM pick"
