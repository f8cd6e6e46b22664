"""Column lists, schemas and constraint specifications of the sales warehouse."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 21 columns of the source extract, in source order, as staging names them.
EXTRACT_COLUMNS = [
    "RowID", "OrderID", "OrderDate", "ShipDate", "ShipMode",
    "CustomerID", "CustomerName", "Segment",
    "Country", "City", "State", "PostalCode", "Region",
    "ProductID", "Category", "SubCategory", "ProductName",
    "Sales", "Quantity", "Discount", "Profit",
]

# The 21 source headers of the extract, in source order (CSV header and workbook row 1).
SOURCE_HEADERS = [
    "Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode",
    "Customer ID", "Customer Name", "Segment",
    "Country", "City", "State", "Postal Code", "Region",
    "Product ID", "Category", "Sub-Category", "Product Name",
    "Sales", "Quantity", "Discount", "Profit",
]

HEADER_TO_COLUMN = dict(zip(SOURCE_HEADERS, EXTRACT_COLUMNS))

# Landing columns that every delivered order-line row carries besides the extract.
LANDING_COLUMNS = ["source_file", "extracted_at"]

STAGING = StructType([StructField(c, StringType(), True) for c in EXTRACT_COLUMNS])

CURRENT_STAGING = StructType(
    STAGING.fields
    + [StructField("source_file", StringType(), True),
       StructField("extracted_at", TimestampNTZType(), True)]
)

MONEY = DecimalType(12, 4)
RATE = DecimalType(5, 4)
MONEY_SUM = DecimalType(22, 4)
PCT = DecimalType(18, 2)
MEAN6 = DecimalType(18, 6)
METRIC = DecimalType(24, 6)

CLEAN = StructType([
    StructField("RowID", LongType()),
    StructField("OrderID", StringType()),
    StructField("OrderDate", DateType()),
    StructField("ShipDate", DateType()),
    StructField("ShipMode", StringType()),
    StructField("CustomerID", StringType()),
    StructField("CustomerName", StringType()),
    StructField("Segment", StringType()),
    StructField("Country", StringType()),
    StructField("City", StringType()),
    StructField("State", StringType()),
    StructField("PostalCode", StringType()),
    StructField("Region", StringType()),
    StructField("ProductID", StringType()),
    StructField("Category", StringType()),
    StructField("SubCategory", StringType()),
    StructField("ProductName", StringType()),
    StructField("Sales", MONEY),
    StructField("Quantity", IntegerType()),
    StructField("Discount", RATE),
    StructField("Profit", MONEY),
])
CLEAN_COLUMNS = [f.name for f in CLEAN.fields]

# Natural attributes of each dimension, in key order.
CUSTOMER_ATTRS = ["CustomerID", "CustomerName", "Segment"]
PRODUCT_ATTRS = ["ProductID", "ProductName", "Category", "SubCategory"]
LOCATION_ATTRS = ["Country", "City", "State", "PostalCode", "Region"]
SHIP_MODE_ATTRS = ["ShipMode"]

DIM_DATE = StructType([
    StructField("DateKey", IntegerType()),
    StructField("FullDate", DateType()),
    StructField("DayNumber", ByteType()),
    StructField("DayName", StringType()),
    StructField("MonthNumber", ByteType()),
    StructField("MonthName", StringType()),
    StructField("QuarterNumber", ByteType()),
    StructField("YearNumber", ShortType()),
    StructField("WeekNumber", ByteType()),
    StructField("IsWeekend", BooleanType()),
])

FACT_COLUMNS = [
    "SalesKey", "SourceRowID", "OrderID", "OrderDateKey", "ShipDateKey",
    "CustomerKey", "ProductKey", "LocationKey", "ShipModeKey",
    "Quantity", "Sales", "Discount", "Profit",
]

# Declared constraints of the six warehouse tables: (table, key column, unique natural key).
TABLE_KEYS = {
    "DimCustomer": ("CustomerKey", ["CustomerID"]),
    "DimProduct": ("ProductKey", ["ProductID", "ProductName", "Category", "SubCategory"]),
    "DimLocation": ("LocationKey", ["City", "State", "PostalCode", "Region"]),
    "DimShipMode": ("ShipModeKey", ["ShipMode"]),
    "DimDate": ("DateKey", ["FullDate"]),
    "FactSales": ("SalesKey", ["SourceRowID"]),
}

# Maximum text lengths declared by the warehouse DDL.
TEXT_LIMITS = {
    "OrderID": 20, "CustomerID": 20,
    "ShipMode": 30, "Segment": 30, "Region": 30, "ProductID": 30, "Category": 30, "SubCategory": 30,
    "Country": 60, "City": 60, "State": 60,
    "CustomerName": 100,
    "ProductName": 300,
    "PostalCode": 10, "DayName": 10, "MonthName": 10,
}

TABLE_ORDER = ["DimCustomer", "DimProduct", "DimLocation", "DimShipMode", "DimDate", "FactSales"]


# Declared schemas of the published tables (the fact with its storage column last).
WAREHOUSE_SCHEMAS = {
    "DimCustomer": "CustomerKey int, CustomerID string, CustomerName string, Segment string",
    "DimProduct": "ProductKey int, ProductID string, ProductName string, Category string, SubCategory string",
    "DimLocation": "LocationKey int, Country string, City string, State string, PostalCode string, Region string",
    "DimShipMode": "ShipModeKey int, ShipMode string",
    "DimDate": "DateKey int, FullDate date, DayNumber tinyint, DayName string, MonthNumber tinyint, MonthName string, "
               "QuarterNumber tinyint, YearNumber smallint, WeekNumber tinyint, IsWeekend boolean",
    "FactSales": "SalesKey bigint, SourceRowID bigint, OrderID string, OrderDateKey int, ShipDateKey int, CustomerKey int, "
                 "ProductKey int, LocationKey int, ShipModeKey int, Quantity int, Sales decimal(12,4), "
                 "Discount decimal(5,4), Profit decimal(12,4), OrderYear int",
}
