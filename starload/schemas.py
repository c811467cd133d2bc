"""Schemas, column lists and declared widths of the retail order warehouse.

Every table has an explicit schema; nothing is inferred. Column names follow the
warehouse's published layout: a 21-field raw feed, a 20-column typed staging
table, an error log and a star of customer, product and date dimensions around
an order-line fact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Raw order-line fields, in export order.
RAW_FIELDS = [
    "RawID", "OrderID", "OrderDate", "ShipDate", "ShipMode", "CustomerID",
    "CustomerName", "Segment", "Country", "City", "StateName", "PostalCode",
    "Region", "ProductID", "Category", "SubCategory", "ProductName", "Sales",
    "Quantity", "Discount", "Profit",
]

# The twenty payload fields (everything but RawID), in schema order.
PAYLOAD_FIELDS = RAW_FIELDS[1:]

# Text and date fields that are trimmed during cleaning.
TRIMMED_FIELDS = [
    "OrderID", "OrderDate", "ShipDate", "ShipMode", "CustomerID", "CustomerName",
    "Segment", "Country", "City", "StateName", "PostalCode", "Region",
    "ProductID", "Category", "SubCategory", "ProductName",
]

# Optional attributes whose empty text becomes NULL after trimming.
BLANKABLE_FIELDS = [
    "Segment", "Country", "City", "StateName", "PostalCode", "Region",
    "Category", "SubCategory",
]

# Names cut to their declared widths after trimming.
TRUNCATED_FIELDS = {"CustomerName": 100, "ProductName": 200}

DATE_FIELDS = ["OrderDate", "ShipDate"]
MONEY_FIELDS = ["Sales", "Profit"]

# Country given to lines whose country is missing.
DEFAULT_COUNTRY = "United States"

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_FIELDS])

# Typed staging table, in column order.
TYPED_SCHEMA = T.StructType([
    T.StructField("OrderID", T.StringType()),
    T.StructField("OrderDate", T.DateType()),
    T.StructField("ShipDate", T.DateType()),
    T.StructField("ShipMode", T.StringType()),
    T.StructField("CustomerID", T.StringType()),
    T.StructField("CustomerName", T.StringType()),
    T.StructField("Segment", T.StringType()),
    T.StructField("Country", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("StateName", T.StringType()),
    T.StructField("PostalCode", T.StringType()),
    T.StructField("Region", T.StringType()),
    T.StructField("ProductID", T.StringType()),
    T.StructField("Category", T.StringType()),
    T.StructField("SubCategory", T.StringType()),
    T.StructField("ProductName", T.StringType()),
    T.StructField("Sales", T.DecimalType(10, 2)),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("Discount", T.DecimalType(5, 2)),
    T.StructField("Profit", T.DecimalType(10, 2)),
])
TYPED_FIELDS = [f.name for f in TYPED_SCHEMA.fields]

# Columns the typed table declares NOT NULL.
NOT_NULL_FIELDS = [
    "OrderID", "OrderDate", "ShipDate", "ShipMode", "CustomerID", "CustomerName",
    "ProductID", "ProductName", "Sales", "Quantity", "Discount", "Profit",
]

# Declared VARCHAR widths of the typed table's text columns.
TYPED_WIDTHS = {
    "OrderID": 20, "ShipMode": 20, "CustomerID": 20, "ProductID": 20,
    "CustomerName": 100,
    "Segment": 50, "Country": 50, "City": 50, "StateName": 50, "PostalCode": 50,
    "Region": 50, "Category": 50, "SubCategory": 50,
    "ProductName": 200,
}

# Key of one order line in the feed and the typed table.
LINE_KEY = ["OrderID", "ProductID"]

ERROR_STAGE = "RAW_TO_TYPED"
ERROR_SCHEMA = T.StructType([
    T.StructField("ErrorAt", T.TimestampNTZType()),
    T.StructField("ErrorStage", T.StringType()),
    T.StructField("Reason", T.StringType()),
    T.StructField("Source_orderID", T.StringType()),
    T.StructField("Source_productID", T.StringType()),
    T.StructField("RAWROW", T.StringType()),
])

CUSTOMER_ATTRS = [
    "CustomerName", "Segment", "Country", "City", "StateName", "PostalCode", "Region",
]
PRODUCT_ATTRS = ["Category", "SubCategory", "ProductName"]

CUSTOMER_SCHEMA = T.StructType(
    [T.StructField("CustomerKey", T.LongType()), T.StructField("CustomerID", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in CUSTOMER_ATTRS]
)
PRODUCT_SCHEMA = T.StructType(
    [T.StructField("ProductKey", T.LongType()), T.StructField("ProductID", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in PRODUCT_ATTRS]
)
DATE_SCHEMA = T.StructType([
    T.StructField("DateKEY", T.IntegerType()),
    T.StructField("FullDate", T.DateType()),
    T.StructField("Day", T.IntegerType()),
    T.StructField("Month", T.IntegerType()),
    T.StructField("MonthName", T.StringType()),
    T.StructField("Quarter", T.IntegerType()),
    T.StructField("Year", T.IntegerType()),
])
FACT_SCHEMA = T.StructType([
    T.StructField("OrderID", T.StringType()),
    T.StructField("OrderDateKey", T.IntegerType()),
    T.StructField("CustomerKey", T.LongType()),
    T.StructField("ProductKey", T.LongType()),
    T.StructField("Sales", T.DecimalType(10, 2)),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("Discount", T.DecimalType(5, 2)),
    T.StructField("Profit", T.DecimalType(10, 2)),
])
FACT_FIELDS = [f.name for f in FACT_SCHEMA.fields]
FACT_KEY = ["OrderID", "ProductKey"]
FACT_MEASURES = ["OrderDateKey", "Sales", "Quantity", "Discount", "Profit"]

# Default calendar range of the date dimension.
CALENDAR_START = "2014-01-04"
CALENDAR_END = "2017-12-30"

# Names of the star tables as the load audit reports them.
AUDIT_NAMES = {
    "customers": "DimCustomers",
    "products": "DimProducts",
    "dates": "DimDates",
    "facts": "FactOrders",
}

AUDIT_SCHEMA = T.StructType([
    T.StructField("TableName", T.StringType()),
    T.StructField("Cnt", T.LongType()),
])


@dataclass(frozen=True)
class Star:
    """The four star tables of one warehouse state."""

    customers: DataFrame
    products: DataFrame
    dates: DataFrame
    facts: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "customers": self.customers,
            "products": self.products,
            "dates": self.dates,
            "facts": self.facts,
        }


STAR_SCHEMAS = {
    "customers": CUSTOMER_SCHEMA,
    "products": PRODUCT_SCHEMA,
    "dates": DATE_SCHEMA,
    "facts": FACT_SCHEMA,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df``'s columns to exactly ``schema``, in its order."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def with_batch(schema: T.StructType) -> T.StructType:
    """The schema with a BatchID column at its end, as in tables that hold several batches."""
    return T.StructType([*schema.fields, T.StructField("BatchID", T.IntegerType())])
