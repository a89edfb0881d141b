"""The shop's raw tables, read with declared schemas, and their conformed shapes.

Raw tables keep the shop's column names. ``conform_*`` functions rename and
cast them into the shapes the operators use:

* lines: ``line_id, order_id, raw_product`` (raw text key)
* headers: ``order_id, ordered_at`` (zoneless order time)
* catalog: ``product_id, status, image, model, price``
* names: ``product_id, language_id, name``
* pairs: ``product_id, other_id, order_count, last_ordered_at``

Any ``spark.read`` source works as long as it has the raw columns; the
``ShopTables`` helper reads a folder of Parquet files named after the tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_PRODUCTS_SCHEMA = T.StructType([
    T.StructField("orders_products_id", T.LongType()),
    T.StructField("orders_id", T.LongType()),
    T.StructField("products_id", T.StringType()),
    T.StructField("products_name", T.StringType()),
    T.StructField("products_quantity", T.DoubleType()),
    T.StructField("final_price", T.DoubleType()),
])

SHOP_ORDERS_SCHEMA = T.StructType([
    T.StructField("orders_id", T.LongType()),
    T.StructField("customers_id", T.LongType()),
    T.StructField("date_purchased", T.TimestampNTZType()),
    T.StructField("orders_status", T.IntegerType()),
    T.StructField("currency", T.StringType()),
    T.StructField("order_total", T.DoubleType()),
    T.StructField("last_modified", T.TimestampNTZType()),
])

LINE_FEED_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("orders_id", T.LongType()),
    T.StructField("orders_products_id", T.LongType()),
    T.StructField("products_id", T.StringType()),
    T.StructField("products_quantity", T.DoubleType()),
    T.StructField("ordered_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("products_id", T.LongType()),
    T.StructField("products_status", T.IntegerType()),
    T.StructField("products_image", T.StringType()),
    T.StructField("products_model", T.StringType()),
    T.StructField("products_price", T.DoubleType()),
    T.StructField("products_quantity", T.IntegerType()),
    T.StructField("products_date_added", T.TimestampNTZType()),
    T.StructField("master_categories_id", T.LongType()),
])

PRODUCT_NAMES_SCHEMA = T.StructType([
    T.StructField("products_id", T.LongType()),
    T.StructField("language_id", T.IntegerType()),
    T.StructField("products_name", T.StringType()),
    T.StructField("products_description", T.StringType()),
    T.StructField("products_url", T.StringType()),
])

PAIR_STORE_SCHEMA = T.StructType([
    T.StructField("products_id", T.LongType()),
    T.StructField("also_products_id", T.LongType()),
    T.StructField("times_purchased", T.LongType()),
    T.StructField("last_purchased", T.TimestampNTZType()),
])

PAGE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("products_id", T.StringType()),
    T.StructField("language_id", T.IntegerType()),
    T.StructField("session_id", T.StringType()),
])

DEBUG_LOG_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("line", T.StringType()),
])

# The shape every pair table has once conformed.
PAIRS_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType(), False),
    T.StructField("other_id", T.LongType(), False),
    T.StructField("order_count", T.LongType(), False),
    T.StructField("last_ordered_at", T.TimestampNTZType(), False),
])

SCHEMAS = {
    "order_products": ORDER_PRODUCTS_SCHEMA,
    "shop_orders": SHOP_ORDERS_SCHEMA,
    "line_feed": LINE_FEED_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "product_names": PRODUCT_NAMES_SCHEMA,
    "pair_store": PAIR_STORE_SCHEMA,
    "page_requests": PAGE_REQUESTS_SCHEMA,
    "debug_log": DEBUG_LOG_SCHEMA,
}


@dataclass(frozen=True)
class ShopTables:
    """A folder holding the shop's tables as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        """Read one raw table with its declared schema (no inference)."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def lines(self) -> DataFrame:
        return conform_lines(self.raw("order_products"))

    def headers(self) -> DataFrame:
        return conform_headers(self.raw("shop_orders"))

    def catalog(self) -> DataFrame:
        return conform_catalog(self.raw("products"))

    def names(self) -> DataFrame:
        return conform_names(self.raw("product_names"))

    def stored_pairs(self) -> DataFrame:
        return conform_stored_pairs(self.raw("pair_store"))

    def feed(self) -> DataFrame:
        return conform_feed(self.raw("line_feed"))

    def feed_stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """The capture feed read as a stream (conformed), whether ``line_feed``
        is one file or a folder of part files."""
        reader = self.spark.readStream.schema(LINE_FEED_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        return conform_feed(reader.parquet(f"{self.folder}/line_feed.parque[t]"))

    def requests(self) -> DataFrame:
        return self.raw("page_requests")

    def debug_log(self) -> DataFrame:
        return self.raw("debug_log")


def conform_lines(order_products: DataFrame) -> DataFrame:
    """Raw order lines as ``line_id, order_id, raw_product``."""
    return order_products.select(
        F.col("orders_products_id").cast("bigint").alias("line_id"),
        F.col("orders_id").cast("bigint").alias("order_id"),
        F.col("products_id").cast("string").alias("raw_product"),
    )


def conform_headers(shop_orders: DataFrame) -> DataFrame:
    """Order headers as ``order_id, ordered_at`` (zoneless)."""
    return shop_orders.select(
        F.col("orders_id").cast("bigint").alias("order_id"),
        F.col("date_purchased").cast("timestamp_ntz").alias("ordered_at"),
    )


def conform_catalog(products: DataFrame) -> DataFrame:
    """Catalog rows as ``product_id, status, image, model, price``."""
    return products.select(
        F.col("products_id").cast("bigint").alias("product_id"),
        F.col("products_status").cast("int").alias("status"),
        F.col("products_image").alias("image"),
        F.col("products_model").alias("model"),
        F.col("products_price").cast("double").alias("price"),
    )


def conform_names(product_names: DataFrame) -> DataFrame:
    """Localized names as ``product_id, language_id, name``."""
    return product_names.select(
        F.col("products_id").cast("bigint").alias("product_id"),
        F.col("language_id").cast("int").alias("language_id"),
        F.col("products_name").alias("name"),
    )


def conform_stored_pairs(pair_store: DataFrame) -> DataFrame:
    """A pair table in the shop's column names, renamed to the pair shape."""
    return pair_store.select(
        F.col("products_id").cast("bigint").alias("product_id"),
        F.col("also_products_id").cast("bigint").alias("other_id"),
        F.col("times_purchased").cast("bigint").alias("order_count"),
        F.col("last_purchased").cast("timestamp_ntz").alias("last_ordered_at"),
    )


def conform_feed(line_feed: DataFrame) -> DataFrame:
    """Captured line events as ``event_id, line_id, order_id, raw_product,
    quantity, ordered_at, received_at``. Works on batch and streaming frames."""
    return line_feed.select(
        F.col("event_id").cast("bigint").alias("event_id"),
        F.col("orders_products_id").cast("bigint").alias("line_id"),
        F.col("orders_id").cast("bigint").alias("order_id"),
        F.col("products_id").cast("string").alias("raw_product"),
        F.col("products_quantity").cast("double").alias("quantity"),
        F.col("ordered_at").cast("timestamp_ntz").alias("ordered_at"),
        F.col("received_at").cast("timestamp").alias("received_at"),
    )


def empty_pairs(spark: SparkSession) -> DataFrame:
    """An empty pair table with the standard schema."""
    return spark.createDataFrame([], PAIRS_SCHEMA)
