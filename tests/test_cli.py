"""The command-line jobs on the hand-worked shop written as raw tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from copurchase import cli
from copurchase.sources.pair_table import PairTable
from copurchase.sources.shop import ORDER_PRODUCTS_SCHEMA, PRODUCTS_SCHEMA, SHOP_ORDERS_SCHEMA
from tests import golden


def write_shop(spark, folder):
    lines = golden.lines(spark).select(
        F.col("line_id").alias("orders_products_id"), F.col("order_id").alias("orders_id"),
        F.col("raw_product").alias("products_id"), F.lit("item").alias("products_name"),
        F.lit(1.0).alias("products_quantity"), F.lit(1.0).alias("final_price"),
    )
    spark.createDataFrame(lines.collect(), ORDER_PRODUCTS_SCHEMA).write.parquet(f"{folder}/order_products.parquet")
    headers = golden.headers(spark).select(
        F.col("order_id").alias("orders_id"), F.lit(1).cast("bigint").alias("customers_id"),
        F.col("ordered_at").alias("date_purchased"), F.lit(1).alias("orders_status"), F.lit("EUR").alias("currency"),
        F.lit(1.0).alias("order_total"), F.col("ordered_at").alias("last_modified"),
    )
    spark.createDataFrame(headers.collect(), SHOP_ORDERS_SCHEMA).write.parquet(f"{folder}/shop_orders.parquet")
    catalog = golden.catalog(spark).select(
        F.col("product_id").alias("products_id"), F.col("status").alias("products_status"),
        F.col("image").alias("products_image"), F.col("model").alias("products_model"),
        F.col("price").alias("products_price"), F.lit(1).alias("products_quantity"),
        F.lit(None).cast("timestamp_ntz").alias("products_date_added"), F.lit(1).cast("bigint").alias("master_categories_id"),
    )
    spark.createDataFrame(catalog.collect(), PRODUCTS_SCHEMA).write.parquet(f"{folder}/products.parquet")


def test_seed_status_purge_serve(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_shop(spark, f"{root}/shop")
    common = ["--shop", f"{root}/shop", "--table", f"{root}/pairs"]
    status = cli.run(["seed", *common, "--max-pairs", "0", "--chunk-orders", "250", "--max-chunks", "1"])
    assert status["state"] == "in_progress"
    assert cli.run(["seed", *common, "--max-pairs", "0", "--chunk-orders", "250"])["state"] == "done"
    assert golden.as_set(PairTable(spark, f"{root}/pairs").read()) == golden.expected_pairs()
    assert cli.run(["purge", *common])["rows_removed"] == 2
    report = cli.run(["status", "--table", f"{root}/pairs"])
    assert report["pair_rows"] == 14 and report["state"] == "done"
    served = cli.run(["serve", *common, "--out", f"{root}/recs", "--audit", f"{root}/audit"])
    assert served["rows"] == spark.read.parquet(f"{root}/recs").count() > 0
    assert spark.read.json(f"{root}/audit").count() == 8
