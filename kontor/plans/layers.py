"""Storage of the three layers: raw, processed and presentation.

Every table is read by its name ``<layer>.<table>``, a view of one of two
versions in folders under one root (``<root>/<layer>/<table>/a`` and ``b``).
A write replaces the version that nobody reads and then moves the name to
it.  So readers find the old rows until the new ones are complete, also
after a write that failed, and a rerun leaves the same rows.

The root must be storage every executor reaches; by default it is a new
folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.functions.dates import fiscal_year
from kontor.plans import growth, kpis
from kontor.plans import processed as P
from kontor.plans.marts import SalesTables, build_on_order
from kontor.plans.quality import unparsed_dates
from kontor.schemas import RAW_TABLES
from kontor.session import shared_dir

LAYERS = ("raw", "processed", "presentation")
#: Independent tables stored at the same time, so that the last tasks of one leave no core idle.
STORED_TOGETHER = 4

#: Column order of each processed table.
PROCESSED_COLUMNS = {
    "category": ["category_id", "category_name", "description", "ingestion_date"],
    "division": ["division_id", "division_name", "ingestion_date"],
    "shipper": ["shipper_id", "company_shipper", "ingestion_date"],
    "customers": ["customer_id", "company_name", "contact_name", "city", "country",
                  "division_id", "env", "ingestion_date"],
    "product": ["product_id", "product_name", "supplier_id", "category_id", "qty_per_unit",
                "unit_cost", "list_price", "units_in_stock", "units_on_order", "total_units",
                "margin_value", "buying_cost", "expected_revenue", "ordered_amount",
                "ingestion_date"],
    "order_headers": ["order_id", "order_date", "customer_id", "employee_id", "shipper_id",
                      "freight", "fiscal_year", "ingestion_date"],
    "order_lines": ["order_id", "line_no", "product_id", "quantity", "sale_price", "discount",
                    "ingestion_date"],
    "shipping": ["order_id", "line_no", "shipper_id", "customer_id", "product_id",
                 "employee_id", "shipping_date", "sh_fiscal_year", "ingestion_date"],
}
PARTITIONS = {"order_headers": ["fiscal_year"], "shipping": ["sh_fiscal_year"]}


def processed_schema(spark: SparkSession, table: str) -> T.StructType:
    """Columns and types of a processed table, whatever fills it."""
    return P.CLEANERS[table](spark.createDataFrame([], RAW_TABLES[table].schema)).select(*PROCESSED_COLUMNS[table]).schema


class Layers:
    """Folders and catalog names of the three layers under ``root``."""

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = ""):
        self.spark = spark
        self.root = (root or shared_dir(spark, "layers")).rstrip("/")
        self.prefix = prefix
        self._columns: dict[tuple[str, str], list[str]] = {}

    def db(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.db(layer)}.{table}"

    def ensure_namespaces(self) -> None:
        """Create the three namespaces if missing (harmless when they exist)."""
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.db(layer)} "
                           f"LOCATION '{self.root}/{layer}'")

    def version(self, layer: str, table: str) -> str | None:
        """Name of the stored version that readers of ``layer.table`` get; None if there is none."""
        full = self.name(layer, table)
        if not self.spark.catalog.tableExists(full):
            return None
        return f"{full}__{self.spark.sql(f"SHOW TBLPROPERTIES {full} ('version')").first().value}"

    def stage(self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str] | None = None) -> DataFrame:
        """Store the next version of a table, which readers get after :meth:`switch`; returns its rows.

        The rows of a partition are brought together first, in as many files as its size asks for.
        """
        self.ensure_namespaces()
        letter = "b" if (self.version(layer, table) or "").endswith("__a") else "a"
        stored = f"{self.name(layer, table)}__{letter}"
        self.spark.sql(f"DROP TABLE IF EXISTS {stored}")
        rows = df.hint("rebalance", *partition_by) if partition_by else df
        writer = rows.write.mode("overwrite").format("parquet").option("path", f"{self.path(layer, table)}/{letter}")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(stored)
        return self._staged(layer, table, letter, df.columns)

    def stage_all(self, builds: dict[str, Callable[[], DataFrame]], layer: str, partitions: dict[str, Sequence[str]] | None = None) -> dict[str, DataFrame]:
        """:meth:`stage` tables that do not read each other, several at a time; returns the rows of each."""
        self.ensure_namespaces()

        def store(table: str) -> DataFrame:
            return self.stage(builds[table](), layer, table, (partitions or {}).get(table))

        with ThreadPoolExecutor(STORED_TOGETHER) as pool:
            waiting = {table: pool.submit(inheritable_thread_target(self.spark)(store), table) for table in builds}
            try:
                return {table: stored.result() for table, stored in waiting.items()}
            except BaseException:
                pool.shutdown(cancel_futures=True)
                raise

    def append(self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str]) -> None:
        """Add rows to the version of a partitioned table that readers get, as new files of their partitions."""
        df.hint("rebalance", *partition_by).write.mode("append").format("parquet").partitionBy(*partition_by).saveAsTable(self.version(layer, table))

    def adopt(self, layer: str, table: str, schema: T.StructType, path: str) -> DataFrame:
        """Make the Parquet files that a stream writes to ``path`` the rows of a table."""
        self.ensure_namespaces()
        stored = f"{self.name(layer, table)}__stream"
        self.spark.sql(f"DROP TABLE IF EXISTS {stored}")
        self.spark.catalog.createTable(stored, path=path, source="parquet", schema=schema)
        self._staged(layer, table, "stream", schema.names)
        return self.switch(layer, [table])[0]

    def _staged(self, layer: str, table: str, letter: str, columns: list[str]) -> DataFrame:
        self._columns[layer, table] = [letter, *columns]
        return self.spark.table(f"{self.name(layer, table)}__{letter}").select(*columns)

    def switch(self, layer: str, tables: Sequence[str]) -> list[DataFrame]:
        """Let readers of ``tables`` get the versions staged last; returns their rows."""
        rows = []
        for table in tables:
            letter, *columns = self._columns[layer, table]
            full, listed = self.name(layer, table), ", ".join(f"`{c}`" for c in columns)
            self.spark.sql(f"CREATE OR REPLACE VIEW {full} TBLPROPERTIES ('version' = '{letter}') AS SELECT {listed} FROM {full}__{letter}")
            rows.append(self.spark.table(f"{full}__{letter}").select(*columns))
        return rows

    def save(self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str] | None = None) -> DataFrame:
        """Replace table ``layer.table`` with ``df`` and return what was stored."""
        self.stage(df, layer, table, partition_by)
        return self.switch(layer, [table])[0]

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))


# Raw layer ------------------------------------------------------------------------

def register_raw_tables(spark: SparkSession, raw_dir: str, layers: Layers,
                        fmt: str = "parquet") -> DataFrame:
    """Make each raw extract queryable as ``raw.<name>`` with its declared types.

    Parquet extracts are registered in place by location; CSV extracts as
    CSV tables with their declared schema and header option.  Re-registering
    replaces the earlier entry.  Returns each name with its row count read
    through the registered name.
    """
    layers.ensure_namespaces()
    counts = []
    for name, spec in RAW_TABLES.items():
        full = layers.name("raw", name)
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        path = f"{raw_dir.rstrip('/')}/{name}.{fmt}"
        if fmt == "csv":
            # a null marker that no field holds keeps quoted empty texts apart from NULL
            spark.sql(f"CREATE TABLE {full} ({spec.ddl}) USING CSV OPTIONS "
                      f"(header 'true', multiLine 'true', escape '\"', nullValue '\\u0001', path '{path}')")
        else:
            spark.sql(f"CREATE TABLE {full} ({spec.ddl}) USING PARQUET LOCATION '{path}'")
        counts.append(spark.table(full).select(F.lit(name).alias("table_name"),
                                               F.count(F.lit(1)).alias("row_count"))
                      .groupBy("table_name").agg(F.sum("row_count").alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("table_name", F.col("row_count").cast("bigint"))


# Processed layer --------------------------------------------------------------------

def ingest(spark: SparkSession, raw_dir: str, table: str, layers: Layers,
           at: dt.datetime | None = None, fmt: str = "parquet") -> DataFrame:
    """Clean one raw extract and replace its processed table; returns the stored rows."""
    tables = SalesTables(spark, raw_dir, fmt=fmt, at=at)
    df = tables.processed(table).select(*PROCESSED_COLUMNS[table])
    return layers.save(df, "processed", table, partition_by=PARTITIONS.get(table)).select(*PROCESSED_COLUMNS[table])


def ingest_all(tables: SalesTables, layers: Layers) -> dict[str, DataFrame]:
    """Clean every raw extract; readers get the new processed tables when all are written."""
    builds = {name: lambda name=name: tables.processed(name).select(*PROCESSED_COLUMNS[name]) for name in RAW_TABLES}
    stored = layers.stage_all(builds, "processed", PARTITIONS)
    layers.switch("processed", list(stored))
    return stored


class ProcessedTables(SalesTables):
    """Marts built from stored processed tables instead of raw extracts.

    The processed tables are already de-duplicated and typed, so the mart
    joins read them directly.
    """

    def __init__(self, spark: SparkSession, layers: Layers, at: dt.datetime | None = None):
        super().__init__(spark, layers.root, at=at)
        self.layers = layers

    def processed(self, name: str) -> DataFrame:
        return self.layers.table("processed", name)

    @property
    def lines(self) -> DataFrame:
        return self.processed("order_lines").drop("discount", "ingestion_date")

    @property
    def headers(self) -> DataFrame:
        return self.processed("order_headers").select("order_id", "order_date", "customer_id",
                                                      "fiscal_year")

    @property
    def customers(self) -> DataFrame:
        return self.processed("customers").select("customer_id", "company_name", "country",
                                                  "division_id")

    @property
    def products(self) -> DataFrame:
        return self.processed("product").drop("ingestion_date")

    @property
    def shipments(self) -> DataFrame:
        return self.processed("shipping").drop("ingestion_date")

    @property
    def categories(self) -> DataFrame:
        return self.processed("category").drop("ingestion_date")

    @property
    def divisions(self) -> DataFrame:
        return self.processed("division").drop("ingestion_date")


# Presentation layer --------------------------------------------------------------

MARTS = ("line_product", "line_customer", "sales_wide", "on_order")


def _mart(tables: SalesTables, name: str, at: dt.datetime | None = None) -> DataFrame:
    return build_on_order(tables.sales_wide, at or tables.at) if name == "on_order" else getattr(tables, name)


def build_mart(tables: SalesTables, name: str, layers: Layers,
               at: dt.datetime | None = None) -> DataFrame:
    """Store one mart as a presentation table; returns the stored rows."""
    return layers.save(_mart(tables, name, at), "presentation", name)


class StoredMarts:
    """Stored marts and the tables they come from, so that each join runs once for all results."""

    def __init__(self, source: SalesTables, marts: dict[str, DataFrame]):
        self.lines, self.products, self.divisions, self.categories = source.lines, source.products, source.divisions, source.categories
        self.line_product, self.line_customer, self.sales_wide = (marts[name] for name in MARTS[:3])
        self._on_order = marts["on_order"]

    def on_order(self) -> DataFrame:
        return self._on_order


#: Results published for dashboards, with default parameters.
PUBLISHED: dict[str, Callable[[SalesTables], DataFrame]] = {
    "product_margin": lambda t: kpis.product_margin(t.lines, t.products),
    "country_sales_by_year": lambda t: kpis.country_sales_by_year(t.sales_wide),
    "yearly_top_expected": lambda t: kpis.yearly_top_expected(t.sales_wide),
    "yearly_top_ordered": lambda t: kpis.yearly_top_ordered(t.sales_wide),
    "category_division_cost": lambda t: kpis.category_division_cost(t.on_order()),
    "division_ordered": lambda t: kpis.division_ordered(t.on_order()),
    "division_country_cost": lambda t: kpis.division_country_cost(t.sales_wide, t.divisions),
    "yearly_top_cost": lambda t: kpis.yearly_top_cost(t.sales_wide),
    "yearly_top_unit_margin": lambda t: kpis.yearly_top_unit_margin(t.sales_wide),
    "avg_sale_per_transaction": lambda t: kpis.avg_sale_per_transaction(t.line_customer),
    "customer_abs_change": lambda t: growth.customer_abs_change(t.line_customer),
    "year_over_year": lambda t: growth.year_over_year(t.line_customer),
    "ytd_vs_last_ytd": lambda t: growth.ytd_vs_last_ytd(t.line_customer),
    "monthly_ytd_series": lambda t: growth.monthly_ytd_series(t.line_customer),
    "sales_margin_by": lambda t: growth.sales_margin_by(t.sales_wide, "country",
                                                        t.divisions, t.categories),
}


def _count_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A small summary frame of (names..., row_count) built from counted tables."""
    width = len(rows[0]) if rows else 2
    names = ["layer", "table_name", "row_count"] if width == 3 else ["table_name", "row_count"]
    schema = ", ".join(f"{n} {'bigint' if n == 'row_count' else 'string'}" for n in names)
    return spark.createDataFrame(rows, schema)


def publish_results(tables: SalesTables, layers: Layers, results: dict[str, Callable] = PUBLISHED) -> DataFrame:
    """Store each business result as a presentation table named after it.

    Readers get the new tables when all of them are written, and keep the old
    ones if one fails.  The marts behind the results are stored first, so that
    each join runs once.  Returns one row per table with the number of rows
    stored, counted from the stored table.
    """
    return _count_rows(tables.spark, _publish(tables, layers, None, results)[len(MARTS):])


def _publish(tables: SalesTables, layers: Layers, at: dt.datetime | None = None, results: dict[str, Callable] = PUBLISHED) -> list[tuple[str, int]]:
    """Store marts and results, then let readers get them all; returns their rows' numbers.

    Each mart is built from the stored one before it where that holds its lines, so that lines meet their orders once.
    """
    marts = layers.stage_all({name: lambda name=name: _mart(tables, name, at) for name in MARTS[:2]}, "presentation")
    marts["sales_wide"] = layers.stage(tables.widened(marts["line_customer"]), "presentation", "sales_wide")
    marts["on_order"] = layers.stage(build_on_order(marts["sales_wide"], at or tables.at), "presentation", "on_order")
    source = StoredMarts(tables, marts)
    stored = marts | layers.stage_all({name: lambda build=build: build(source) for name, build in results.items()}, "presentation")
    layers.switch("presentation", list(stored))
    return [(name, rows.count()) for name, rows in stored.items()]


def refresh_all_layers(spark: SparkSession, raw_dir: str, layers: Layers,
                       at: dt.datetime | None = None, fmt: str = "parquet") -> DataFrame:
    """Raw -> processed -> marts -> published results in one repeatable run.

    Ingestion runs before the marts and the marts before the results; the
    marts are built from the stored processed tables and the results from
    the stored marts, so each join and each cleaning step runs once.
    """
    layers.ensure_namespaces()
    stored = ingest_all(SalesTables(spark, raw_dir, fmt=fmt, at=at), layers)
    written: list[tuple[str, str, int]] = [("processed", name, rows.count()) for name, rows in stored.items()]
    written += [("presentation", *counted) for counted in _publish(ProcessedTables(spark, layers, at=at), layers, at)]
    return _count_rows(spark, written)


# Partitioned copies ------------------------------------------------------------------

def lines_by_month(tables: SalesTables) -> DataFrame:
    """Sales lines with the order year and month (NULL without a date)."""
    sw = tables.sales_wide
    return sw.select("order_id", "line_no", "customer_id", "product_id", "quantity",
                     "sale_price", "order_date", fiscal_year("order_date").alias("fiscal_year"),
                     F.month("order_date").alias("fiscal_month"))


def partition_lines_by_month(tables: SalesTables, layers: Layers) -> DataFrame:
    """Store sales lines partitioned by (fiscal_year, fiscal_month); returns the stored rows.

    A month is then read alone by filtering on both partition columns.
    """
    df = lines_by_month(tables)
    return layers.save(df, "presentation", "lines_by_month",
                       partition_by=["fiscal_year", "fiscal_month"])


def read_month(layers: Layers, year: int, month: int) -> DataFrame:
    """One month of the stored lines; only that partition's files are read."""
    t = layers.table("presentation", "lines_by_month")
    return t.where((F.col("fiscal_year") == year) & (F.col("fiscal_month") == month))


def lines_of_year(tables: SalesTables, layers: Layers,
                  years: Sequence[int] = (2010, 2011)) -> DataFrame:
    """Store the line/customer mart's chosen years and expose one view per year.

    The slice is stored once, partitioned by year; ``<presentation>.lines_<year>``
    views read single partitions.  Returns the stored rows of all chosen years.
    """
    lc = tables.line_customer.where(F.col("fiscal_year").isin(list(years)))
    df = lc.select(F.col("fiscal_year").alias("year"), "order_id", "line_no", "customer_id",
                   "company_name", "product_id", "quantity", "sale_price", "order_date")
    stored = layers.save(df, "presentation", "lines_of_year", partition_by=["year"])
    full = layers.name("presentation", "lines_of_year")
    for y in years:
        layers.spark.sql(f"CREATE OR REPLACE VIEW {layers.name('presentation', f'lines_{int(y)}')} "
                         f"AS SELECT * FROM {full} WHERE year = {int(y)}")
    return stored


def store_unparsed_dates(tables: SalesTables, layers: Layers) -> DataFrame:
    """Quarantine raw rows with bad date text beside the processed tables."""
    return layers.save(unparsed_dates(tables), "processed", "unparsed_dates")


REGISTER_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in RAW_TABLES)
