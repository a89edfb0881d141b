"""Building and combining pair tables.

For distinct valid products a and b, let O(a, b) be the set of orders holding
both. The pair table has one row per directed pair with O non-empty:
``order_count`` = |O| and ``last_ordered_at`` = the latest order time in O.
Tables built from disjoint sets of orders combine by (sum, max), which is
what makes chunked backfill and streaming capture possible.

Plan: valid lines are grouped once by order into a set of distinct products
(map-side partial aggregation), joined with the order headers on the same
key, exploded into ordered pairs, dealt out by pair and aggregated. Few pairs
repeat within a task, so they are not combined before they are dealt out.
Popular products spread over many pair keys.
Very large orders never reach a single task: their products are gathered in
cells of two groups each (see ``order_pairs``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copurchase.operators.cleaning import dated_headers, valid_lines

# Orders with more lines than this are paired in cells (their pair output
# grows with the square of their size); also the size of a cell's groups.
BULK_BASKET = 500

PAIR_COLUMNS = ["product_id", "other_id", "order_count", "last_ordered_at"]


def order_range(df: DataFrame, start: int | None, end: int | None, column: str = "order_id") -> DataFrame:
    """Rows whose order id lies in the inclusive range [start, end]; ids
    below 1 never count. ``None`` leaves a side open. Pushed to the scan."""
    low = max(int(start), 1) if start is not None else 1
    cond = F.col(column) >= low
    if end is not None:
        cond = cond & (F.col(column) <= int(end))
    return df.where(cond)


def shuffle_partitions(frame: DataFrame) -> int:
    """The session's number of shuffle partitions. Given to ``repartition``, it is kept;
    adaptive execution merges others until their compressed bytes fill a task, which for
    rows of a few small numbers are many millions of rows to hold in memory."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def baskets(lines: DataFrame) -> DataFrame:
    """One row per order with its distinct valid products: ``order_id, products``.
    Gathers each order into one row, so use it for ordinary orders only
    (see ``order_pairs`` for the split path)."""
    return valid_lines(lines).groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))


def _marked(lines: DataFrame, anchors: DataFrame | None, partners: DataFrame | None) -> DataFrame:
    """``order_id, first, second``: the product of each line as either end of a
    pair, null where it is no anchor or no partner. Products are looked up per
    line, before pairs exist: an order has far fewer lines than pairs."""
    rows = lines.select("order_id", "product_id")
    for end, wanted, column in (("first", anchors, "product_id"), ("second", partners, "other_id")):
        if wanted is None:
            rows = rows.withColumn(end, F.col("product_id"))
        else:
            ids = wanted.select(F.col(column).alias("product_id")).distinct()
            rows = rows.join(ids.withColumn(end, F.col("product_id")), "product_id", "left")
    return rows.select("order_id", "first", "second")


def pairs_in_cells(left: DataFrame, right: DataFrame, cell_size: int) -> DataFrame:
    """Each product of ``left`` (``order_id, first``) with every other product of
    ``right`` (``order_id, second``) in its order; further columns are kept.

    The products of an order with more than ``2 * cell_size`` rows are dealt into groups. A row is
    copied for each group of the other side, and the two groups of a cell are joined
    under a key of their own, so that one huge order is spread over many tasks."""
    # Counted apart and joined, not as one union: Spark may take a union of sides that are partitioned
    # alike as partitioned too, and the job fails when it is not.
    firsts, seconds = (rows.groupBy("order_id").agg(F.count(F.lit(1)).alias(name)) for rows, name in ((left, "l"), (right, "r")))
    sizes = firsts.join(seconds, "order_id").select("order_id", (F.col("l") + F.col("r")).alias("n"))
    large = sizes.where(F.col("n") > 2 * int(cell_size)).select("order_id", F.ceil(F.col("n") / F.lit(2 * int(cell_size))).cast("int").alias("groups"))

    def dealt(rows: DataFrame, product: str, own: str, other: str) -> DataFrame:
        n = F.coalesce("groups", F.lit(1))
        placed = rows.join(large, "order_id", "left").withColumn(own, F.pmod(F.xxhash64(product), n).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), n - 1))).drop("groups")

    cells = dealt(left, "first", "i", "j").join(dealt(right, "second", "j", "i"), ["order_id", "i", "j"])
    return cells.where(F.col("first") != F.col("second")).drop("i", "j")


def _celled(rows: DataFrame, cell_size: int) -> DataFrame:
    """``order_id, firsts, seconds`` for each cell of the large orders in ``rows``
    (``order_id, first, second, n_lines``).

    The products of an order are dealt into groups of about ``cell_size``; a cell holds one
    group of first and one of second products. Cells are gathered by a key of their own, so
    that one huge order is spread over many tasks."""
    groups = F.ceil(F.col("n_lines") / F.lit(int(cell_size))).cast("int")
    group = F.pmod(F.xxhash64(F.coalesce("first", "second")), groups).cast("int")
    dealt = rows.withColumn("groups", groups).withColumn("own", group).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
    )
    sides = F.array(
        F.struct(F.col("own").alias("i"), F.col("other").alias("j"), "first", F.lit(None).cast("bigint").alias("second")),
        F.struct(F.col("other").alias("i"), F.col("own").alias("j"), F.lit(None).cast("bigint").alias("first"), "second"),
    )
    placed = dealt.select("order_id", F.explode(sides).alias("side")).select(
        F.struct("order_id", "side.i", "side.j").alias("cell"), "side.first", "side.second"
    ).where("first is not null or second is not null")
    return placed.groupBy("cell").agg(F.collect_set("first").alias("firsts"), F.collect_set("second").alias("seconds")).select(
        "cell.order_id", "firsts", "seconds"
    )


def order_pairs(lines: DataFrame, headers: DataFrame | None = None, bulk_basket: int = BULK_BASKET,
                anchors: DataFrame | None = None, partners: DataFrame | None = None) -> DataFrame:
    """One row per order and ordered pair of distinct products it holds:
    ``order_id, ordered_at, product_id, other_id``.

    ``lines``: valid lines (``order_id, product_id``; copies and repeated
    products allowed). With ``headers`` (``order_id, ordered_at``), orders
    without a dated header are dropped and the time is attached; without,
    the time is null. With ``anchors`` (``product_id``), only pairs whose
    first product is an anchor are produced; with ``partners``
    (``other_id``), only pairs whose second product is one of them.

    An order is gathered into product sets and exploded twice, which is one
    shuffle of the lines. Orders with more than ``bulk_basket`` lines (a cheap
    map-side count) are gathered in cells instead (see ``_celled``), so no such
    order reaches a single task. The set of their ids is joined, not broadcast
    by hand: adaptive execution broadcasts it when it is small.
    """
    rows = _marked(lines, anchors, partners)
    bulk = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_lines")).where(F.col("n_lines") > int(bulk_basket))
    one_set = anchors is None and partners is None
    ordinary = rows.join(bulk, "order_id", "left_anti").groupBy("order_id").agg(
        F.collect_set("first").alias("firsts"), *([] if one_set else [F.collect_set("second").alias("seconds")])
    ).select("order_id", "firsts", F.col("firsts" if one_set else "seconds").alias("seconds"))
    sets = ordinary.unionByName(_celled(rows.join(bulk, "order_id"), bulk_basket)).where(
        (F.size("firsts") >= 1) & (F.size("seconds") >= 1)
    )
    if headers is not None:
        # Adaptive execution merges partitions by their bytes, but orders have far more pairs than products.
        # A number of partitions that it keeps leaves each task few pairs to make.
        sets = sets.join(dated_headers(headers), "order_id").repartition(shuffle_partitions(lines), "order_id", "ordered_at")
    else:
        sets = sets.withColumn("ordered_at", F.lit(None).cast("timestamp_ntz"))
    return (
        sets.select("order_id", "ordered_at", F.explode("firsts").alias("product_id"), "seconds")
        .select("order_id", "ordered_at", "product_id", F.explode("seconds").alias("other_id"))
        .where(F.col("product_id") != F.col("other_id"))
    )


def basket_pairs(lines: DataFrame, bulk_basket: int = BULK_BASKET) -> DataFrame:
    """Every ordered pair of distinct products per order, both directions:
    ``order_id, product_id, other_id``. Headers are not consulted."""
    return order_pairs(valid_lines(lines), None, bulk_basket).select("order_id", "product_id", "other_id")


def aggregate_pairs(pairs: DataFrame) -> DataFrame:
    """``(order_id?, ordered_at, product_id, other_id)`` rows, one per order
    and pair, to the pair table."""
    return pairs.repartition(shuffle_partitions(pairs), "product_id", "other_id").groupBy("product_id", "other_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.max("ordered_at").alias("last_ordered_at")
    )


def build_pairs(lines: DataFrame, headers: DataFrame, start: int | None = None, end: int | None = None,
                bulk_basket: int = BULK_BASKET, partners: DataFrame | None = None) -> DataFrame:
    """The pair table of the orders in [start, end] (all orders by default).

    ``lines``: ``order_id, raw_product`` (or ``product_id``), optionally
    ``line_id``; ``headers``: ``order_id, ordered_at``. Lines of orders
    without a dated header do not count; the catalog plays no part, unless
    ``partners`` (``other_id``) restricts the second product, which drops
    the other pairs before the pair shuffle.
    """
    scoped_lines = valid_lines(order_range(lines, start, end))
    scoped_headers = order_range(headers, start, end)
    return aggregate_pairs(order_pairs(scoped_lines, scoped_headers, bulk_basket, partners=partners)).select(
        *PAIR_COLUMNS
    )


def fold_pairs(pairs: DataFrame) -> DataFrame:
    """One row per pair of a table that may hold a pair several times (pieces
    built from disjoint orders): counts add up, the later time wins."""
    return pairs.groupBy("product_id", "other_id").agg(
        F.sum("order_count").cast("bigint").alias("order_count"), F.max("last_ordered_at").alias("last_ordered_at")
    )


def merge_pairs(*tables: DataFrame) -> DataFrame:
    """Fold pair tables built from disjoint orders: counts add up, the later
    time wins. Associative and commutative; an empty table is neutral."""
    tables = [t.select(*PAIR_COLUMNS) for t in tables if t is not None]
    if len(tables) == 1:
        return tables[0]
    return fold_pairs(reduce(DataFrame.unionByName, tables))


def basket_size_profile(lines: DataFrame) -> DataFrame:
    """Per basket size n (distinct valid products): orders and the directed
    pair increments they produce, ``orders * n * (n - 1)``."""
    sizes = valid_lines(lines).groupBy("order_id").agg(F.count_distinct("product_id").alias("n_products"))
    return (
        sizes.groupBy("n_products")
        .agg(F.count(F.lit(1)).alias("orders"))
        .select(
            F.col("n_products").cast("bigint"),
            F.col("orders").cast("bigint"),
            (F.col("orders") * F.col("n_products") * (F.col("n_products") - 1)).cast("bigint").alias("pair_increments"),
        )
    )


def pair_stats(pairs: DataFrame) -> DataFrame:
    """One row: ``pair_rows`` and the exact number of distinct anchors."""
    return pairs.agg(
        F.count(F.lit(1)).cast("bigint").alias("pair_rows"),
        F.count_distinct("product_id").cast("bigint").alias("products_covered"),
    )


def approx_pair_stats(pairs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: exact ``pair_rows`` and a HyperLogLog++ estimate of distinct
    anchors (relative standard deviation ``rsd``): one pass, no shuffle of ids."""
    return pairs.agg(
        F.count(F.lit(1)).cast("bigint").alias("pair_rows"),
        F.approx_count_distinct("product_id", rsd).cast("bigint").alias("products_covered_approx"),
    )
