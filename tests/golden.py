"""A hand-worked shop: ten orders covering repeated products, ties, a
missing header, an invalid id, and disabled or deleted products.

All dates are midnight in January 2026. The catalog holds 10, 20, 30, 40,
50, 80 and 90 with status 1 and 60 with status 0; product 70 was deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# (order id, day of January 2026 or None for a missing header, product keys in line order)
ORDERS = [
    (1, 1, ["10", "20", "30"]),
    (2, 2, ["10", "20", "20"]),
    (3, 3, ["10", "40"]),
    (4, 4, ["50"]),
    (5, 5, ["10", "60", "0"]),
    (6, 3, ["10", "70"]),
    (7, None, ["20", "30"]),
    (501, 1, ["10", "30"]),
    (502, 3, ["10", "80"]),
    (503, 6, ["60", "90"]),
]

CATALOG = [(10, 1), (20, 1), (30, 1), (40, 1), (50, 1), (60, 0), (80, 1), (90, 1)]

# Expected pairs, one direction: (a, b, order count, day of last order).
PAIRS = [
    (10, 20, 2, 2), (10, 30, 2, 1), (10, 40, 1, 3), (10, 60, 1, 5),
    (10, 70, 1, 3), (10, 80, 1, 3), (20, 30, 1, 1), (60, 90, 1, 6),
]


def day(d: int) -> dt.datetime:
    return dt.datetime(2026, 1, d)


def line_rows() -> list[tuple]:
    rows, line_id = [], 0
    for order_id, _, keys in ORDERS:
        for key in keys:
            line_id += 1
            rows.append((line_id, order_id, key))
    return rows


def lines(spark: SparkSession) -> DataFrame:
    schema = "line_id long, order_id long, raw_product string"
    return spark.createDataFrame(line_rows(), schema)


def headers(spark: SparkSession) -> DataFrame:
    rows = [(order_id, day(d)) for order_id, d, _ in ORDERS if d is not None]
    schema = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("ordered_at", T.TimestampNTZType())])
    return spark.createDataFrame(rows, schema)


def catalog(spark: SparkSession, deleted: tuple = ()) -> DataFrame:
    rows = [(pid, status, None if pid % 20 == 0 else f"img/{pid}.jpg", f"M{pid}", float(pid))
            for pid, status in CATALOG if pid not in deleted]
    return spark.createDataFrame(rows, "product_id long, status int, image string, model string, price double")


def expected_pairs() -> set[tuple]:
    both = set()
    for a, b, n, d in PAIRS:
        both.add((a, b, n, day(d)))
        both.add((b, a, n, day(d)))
    return both


def feed(spark: SparkSession, exclude_orders: tuple = (7,)) -> DataFrame:
    """The golden lines as captured events (conformed feed shape); each line
    arrives one second after the previous one."""
    start = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)
    when = {order_id: d for order_id, d, _ in ORDERS}
    rows = []
    for i, (line_id, order_id, key) in enumerate(line_rows()):
        if order_id in exclude_orders:
            continue
        rows.append((i + 1, line_id, order_id, key, 1.0, day(when[order_id] or 1), start + dt.timedelta(seconds=i)))
    schema = T.StructType([
        T.StructField("event_id", T.LongType()), T.StructField("line_id", T.LongType()),
        T.StructField("order_id", T.LongType()), T.StructField("raw_product", T.StringType()),
        T.StructField("quantity", T.DoubleType()), T.StructField("ordered_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampType()),
    ])
    return spark.createDataFrame(rows, schema)


def as_set(df: DataFrame, columns=("product_id", "other_id", "order_count", "last_ordered_at")) -> set[tuple]:
    return {tuple(row[c] for c in columns) for row in df.select(*columns).collect()}


def lists(df: DataFrame) -> dict[int, list[int]]:
    out: dict[int, list[tuple]] = {}
    for row in df.select("product_id", "rank", "other_id").collect():
        out.setdefault(row["product_id"], []).append((row["rank"], row["other_id"]))
    return {k: [o for _, o in sorted(v)] for k, v in out.items()}
