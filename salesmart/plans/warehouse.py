"""Build the six warehouse tables from landed deliveries, once per session and source.

Plan of the build (each arrow that says "write" cuts the lineage in the shared folder):

    order_lines --rows delivered again shuffled on RowID--> current staging --typed, write--> clean table
    clean table --distinct, range, write--> DimCustomer, DimProduct, DimLocation, DimShipMode
    clean table --min/max--> bounds --sequence--> DimDate (bounded by the time span)
    clean table --join dims on natural attributes--> fact rows --range on RowID, write by OrderYear--> FactSales

Whole order lines are shuffled only if they were delivered again. Fact rows, which are much narrower, are shuffled once.

The fact is stored partitioned by order year and sorted by order date within files, so
reports filtered on a year read only that year's files and date-range scans skip row groups.
"""

from __future__ import annotations

import logging
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.calendar import date_key
from salesmart.operators.cleanse import clean_rows
from salesmart.operators.keys import KEY, Ranked, range_partitions, rank_rows
from salesmart.operators.model import (
    Dimension,
    date_bounds,
    dim_customer,
    dim_date,
    dim_location,
    dim_product,
    dim_ship_mode,
    resolve_keys,
)
from salesmart.schemas import FACT_COLUMNS
from salesmart.session import materialize
from salesmart.sources.deliveries import current_staging, read_order_lines

log = logging.getLogger(__name__)


@dataclass
class Warehouse:
    """The built tables of one load. `fact` carries the storage column OrderYear."""

    staging: DataFrame
    clean: DataFrame
    sales_keys: Ranked
    customer: Dimension
    product: Dimension
    location: Dimension
    ship_mode: Dimension
    calendar: DataFrame
    fact: DataFrame

    @property
    def dimensions(self) -> list[Dimension]:
        return [self.customer, self.product, self.location, self.ship_mode]

    def fact_table(self) -> DataFrame:
        """FactSales as declared, without the storage column."""
        return self.fact.select(*FACT_COLUMNS)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "DimCustomer": self.customer.table,
            "DimProduct": self.product.table,
            "DimLocation": self.location.table,
            "DimShipMode": self.ship_mode.table,
            "DimDate": self.calendar,
            "FactSales": self.fact_table(),
        }


def fact_rows(clean: DataFrame, dims: list[Dimension]) -> DataFrame:
    """One fact row per valid row, its four member keys resolved and its date keys computed, still without SalesKey.

    The largest dimension comes last: if its join needs a shuffle, the others' texts are gone by then.
    """
    rows = clean.select(
        "RowID",
        "OrderID",
        date_key(F.col("OrderDate")).alias("OrderDateKey"),
        date_key(F.col("ShipDate")).alias("ShipDateKey"),
        *[c for d in dims for c in d.attrs],
        "Quantity", "Sales", "Discount", "Profit",
    )
    keyed = resolve_keys(rows, sorted(dims, key=lambda dim: dim.members))
    return keyed.select("RowID", *[c for c in FACT_COLUMNS if c not in ("SalesKey", "SourceRowID")], order_year().alias("OrderYear"))


def order_year() -> Column:
    return F.call_function("div", F.col("OrderDateKey"), F.lit(10000)).cast("int")


def lay_out_fact(fact: DataFrame, partitions: int | None = None) -> DataFrame:
    """Fact ranged on order date (ties split by SalesKey) and sorted within partitions.

    The tie-breaker keeps one very busy day from landing in a single task.
    """
    spark = fact.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    # The year comes first because a partitioned write sorts by it and keeps the order below it only then.
    order = [F.col("OrderYear"), F.col("OrderDateKey"), F.col("SalesKey")]
    return (
        fact.withColumn("OrderYear", order_year())
        .repartitionByRange(max(1, n), *order)
        .sortWithinPartitions(*order)
    )


def build_warehouse(order_lines: DataFrame) -> Warehouse:
    """Run the transform of the load over landed deliveries and return the built tables."""
    return build_from_staging(current_staging(order_lines))


def build_from_staging(staging: DataFrame) -> Warehouse:
    """Build the tables from staging rows, which are read once."""
    spark = staging.sparkSession
    clean_t = materialize(clean_rows(staging), "clean_rows")
    parts = range_partitions(spark, clean_t.count())
    # The four dimensions are independent jobs over the clean table; submit them together.
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = [pool.submit(f, clean_t, parts) for f in (dim_customer, dim_product, dim_location, dim_ship_mode)]
        customer, product, location, ship_mode = [f.result() for f in futures]
    calendar = materialize(dim_date(date_bounds(clean_t)).coalesce(1), "DimDate")
    dims = [customer, product, location, ship_mode]
    ranked = rank_rows(fact_rows(clean_t, dims), ["RowID"], "FactSales", parts, stored_by=["OrderYear", "OrderDateKey"])
    keyed = ranked.keyed().withColumns({"SalesKey": F.col(KEY), "SourceRowID": F.col("RowID")})
    fact = keyed.select(*FACT_COLUMNS, "OrderYear")
    return Warehouse(staging, clean_t, ranked, customer, product, location, ship_mode, calendar, fact)


_staging: dict[tuple, DataFrame] = {}
_warehouses: dict[tuple, Warehouse] = {}
_lock = threading.RLock()


def _delivered(lines: DataFrame, data_dir: str) -> tuple:
    """What a build is kept under: the session, the folder, and the files delivered so far."""
    return id(lines.sparkSession.sparkContext._jsc), data_dir, tuple(sorted(lines.inputFiles()))


def staging_for(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current staging of `data_dir`'s deliveries, written once until files are added."""
    lines = read_order_lines(spark, data_dir)
    key = _delivered(lines, data_dir)
    with _lock:
        if key not in _staging:
            _staging[key] = materialize(current_staging(lines), "current_staging")
        return _staging[key]


def warehouse_for(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse of `data_dir`'s deliveries, built once until files are added."""
    lines = read_order_lines(spark, data_dir)
    key = _delivered(lines, data_dir)
    with _lock:
        if key not in _warehouses:
            _warehouses[key] = build_from_staging(_staging[key]) if key in _staging else build_warehouse(lines)
        return _warehouses[key]
