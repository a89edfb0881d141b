"""The read path: ranked lists for many anchors at once, with fallback to
order history, the display gate, grid layout and localized cards.

Where a web page asks for one product at a time, these operators answer for
every requested anchor in one job; the result can be loaded into a serving
store. Lists are at most k rows per anchor, so the per-anchor windows after
the top-k cut are tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copurchase.functions.keys import product_key_id
from copurchase.functions.ordering import normalize_ranking
from copurchase.operators.cleaning import valid_lines
from copurchase.operators.pairs import aggregate_pairs, order_pairs
from copurchase.operators.ranking import RANKED_COLUMNS, lookup_pairs, ranked_sellable, sellable_catalog, sellable_pairs

REC_COLUMNS = RANKED_COLUMNS + ["source"]

# Where a list came from.
SOURCE_PAIR_TABLE = "pair_table"
SOURCE_FALLBACK = "stock_fallback"
SOURCE_DISABLED = "disabled"
SOURCE_NONE = "none"


def request_product_ids(requests: DataFrame) -> DataFrame:
    """Page requests with a valid product id (leading digits, at least 1)."""
    return requests.withColumn("product_id", product_key_id("products_id")).where(F.col("product_id") >= 1)


def requested_anchors(requests: DataFrame) -> DataFrame:
    """Per requested product: request count, distinct sessions, first and last
    request time."""
    return request_product_ids(requests).groupBy("product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count_distinct("session_id").cast("bigint").alias("sessions"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )


def anchor_ids(requests: DataFrame) -> DataFrame:
    """The distinct valid product ids of page requests: ``product_id``."""
    return request_product_ids(requests).select("product_id").distinct()


def history_partners(lines: DataFrame, headers: DataFrame, anchors: DataFrame,
                     partners: DataFrame | None = None) -> DataFrame:
    """Pairs (anchor, partner) from order history, computed only for the
    anchors. Lines are first restricted to the orders that hold an anchor (a
    semi join; an anchor filter cannot pass through the per-order gathering),
    then the baskets are exploded once, kept where the first product is an
    anchor, and exploded again. No self-join of all lines. With
    ``partners`` (``other_id``), other partners are dropped before the pair
    aggregation."""
    valid = valid_lines(lines)
    wanted = anchors.select("product_id")
    anchor_orders = valid.join(wanted, "product_id", "left_semi").select("order_id").distinct()
    scoped = valid.join(anchor_orders, "order_id", "left_semi")
    return aggregate_pairs(order_pairs(scoped, headers, anchors=wanted, partners=partners))


def live_recommend(lines: DataFrame, headers: DataFrame, catalog: DataFrame, anchors: DataFrame, k: int = 6,
                   seed: int | None = None) -> DataFrame:
    """Answer anchors straight from order history, without a pair table.

    An anchor's n sellable partners are sorted by last purchase (latest
    first), then partner id; the answer is the k rows starting at
    ``offset = h mod (max(n - k, 0) + 1)``, where h is the first 8 hex digits
    of MD5(``"seed:anchor"``) as an unsigned number. Without a seed the
    offset is 0 and this is a plain top-k.
    """
    sellable = sellable_catalog(catalog)
    partners = history_partners(lines, headers, anchors, partners=sellable.select("other_id"))
    if k <= 0:
        return partners.limit(0).withColumn("rank", F.lit(1)).withColumn("image", F.lit(None).cast("string")).select(
            *RANKED_COLUMNS
        )
    order = Window.partitionBy("product_id").orderBy(F.col("last_ordered_at").desc(), F.col("other_id").asc())
    if seed is None:
        ranked = partners.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    else:
        h = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(int(seed))), F.col("product_id").cast("string"))), 1, 8),
                   16, 10).cast("bigint")
        whole = Window.partitionBy("product_id")
        ranked = (
            partners.withColumn("position", F.row_number().over(order))
            .withColumn("n", F.count(F.lit(1)).over(whole))
            .withColumn("offset", F.pmod(h, F.greatest(F.col("n") - k, F.lit(0)) + 1))
            .where((F.col("position") > F.col("offset")) & (F.col("position") <= F.col("offset") + k))
            .withColumn("rank", (F.col("position") - F.col("offset")).cast("int"))
        )
    return ranked.join(sellable, "other_id").select(*RANKED_COLUMNS)


def recommend_ungated(pairs: DataFrame | None, catalog: DataFrame, anchors: DataFrame | None, lines: DataFrame | None = None,
                      headers: DataFrame | None = None, *, ranking: str = "affinity", k: int = 6, enabled: bool = True,
                      fallback: bool = True, seed: int = 0, live_seed: int | None = None) -> DataFrame:
    """Ranked lists for ``anchors`` before the display gate, with ``source``.

    Enabled: the stored sellable list ranked by ``ranking`` (``pair_table``);
    anchors with no sellable stored pair get their history answer
    (``stock_fallback``) when ``fallback`` is on. Sources never mix within a
    list and short lists are not topped up. Disabled: every anchor is
    answered from history (``disabled``) and the pair table is not read.
    Without ``anchors``, the pair table's own anchors are answered.
    """
    if anchors is None:
        if pairs is None:
            raise ValueError("give anchors, or a pair table whose anchors are answered")
        anchors = pairs.select("product_id").distinct()
    if not enabled:
        return live_recommend(lines, headers, catalog, anchors, k, live_seed).withColumn("source", F.lit(SOURCE_DISABLED))
    stored = ranked_sellable(lookup_pairs(pairs, anchors), catalog, k, normalize_ranking(ranking), seed)
    stored = stored.withColumn("source", F.lit(SOURCE_PAIR_TABLE))
    if not fallback:
        return stored
    # A product with a sellable stored pair has a first rank.
    covered = stored.where(F.col("rank") == 1).select("product_id")
    uncovered = anchors.select("product_id").distinct().join(covered, "product_id", "left_anti")
    live = live_recommend(lines, headers, catalog, uncovered, k, live_seed).withColumn("source", F.lit(SOURCE_FALLBACK))
    return stored.unionByName(live)


def display_gate(recs: DataFrame, min_display: int = 1, columns: int = 3) -> DataFrame:
    """Keep an anchor's whole list only when it has at least ``min_display``
    rows; a minimum or a column count of 0 shows nothing. The test follows
    the k cut, so a minimum above k leaves nothing."""
    if min_display <= 0 or columns <= 0:
        return recs.limit(0)
    sized = recs.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("product_id")))
    return sized.where(F.col("_n") >= min_display).drop("_n")


def recommend(pairs: DataFrame | None, catalog: DataFrame, anchors: DataFrame | None, lines: DataFrame | None = None,
              headers: DataFrame | None = None, *, ranking: str = "affinity", k: int = 6, min_display: int = 1,
              columns: int = 3, enabled: bool = True, fallback: bool = True, seed: int = 0,
              live_seed: int | None = None) -> DataFrame:
    """The whole read path: ranked lists, fallback, then the display gate."""
    ungated = recommend_ungated(pairs, catalog, anchors, lines, headers, ranking=ranking, k=k, enabled=enabled,
                                fallback=fallback, seed=seed, live_seed=live_seed)
    return display_gate(ungated, min_display, columns).select(*REC_COLUMNS)


def serving_audit(anchors: DataFrame, ungated: DataFrame, *, ranking: str = "Affinity", enabled: bool = True,
                  fallback: bool = True) -> DataFrame:
    """One ``render`` event per anchor: the source that served it and how many
    rows that source produced before the display gate."""
    counts = ungated.groupBy("product_id").agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.first("source").alias("_source"))
    if not enabled:
        source = F.lit(SOURCE_DISABLED)
    else:
        source = F.when(F.col("_source") == SOURCE_PAIR_TABLE, F.lit(SOURCE_PAIR_TABLE)).otherwise(
            F.lit(SOURCE_FALLBACK if fallback else SOURCE_NONE)
        )
    return (
        anchors.select("product_id").distinct()
        .join(counts, "product_id", "left")
        .select(
            F.lit("render").alias("event"),
            "product_id",
            source.alias("source"),
            F.lit(ranking).alias("ranking"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        )
    )


def grid_layout(recs: DataFrame, columns: int = 3) -> DataFrame:
    """Grid cells filled left to right from (0, 0); every cell of a list has
    width ``floor(100 / min(list length, columns))``."""
    if columns <= 0:
        return recs.limit(0).select("product_id", "rank", "other_id", F.lit(0).alias("grid_row"),
                                    F.lit(0).alias("grid_col"), F.lit(0).alias("width_pct"))
    n = F.count(F.lit(1)).over(Window.partitionBy("product_id"))
    return recs.select(
        "*",
        ((F.col("rank") - 1) / F.lit(columns)).cast("int").alias("grid_row"),
        F.pmod(F.col("rank") - 1, F.lit(columns)).cast("int").alias("grid_col"),
        F.floor(F.lit(100) / F.least(n, F.lit(columns))).cast("int").alias("width_pct"),
    )


def nested_grid(cells: DataFrame) -> DataFrame:
    """One nested value per anchor: display rows in order, each a list of
    ``(other_id, image, width_pct)`` cells in column order."""
    row_cells = cells.groupBy("product_id", "source", "grid_row").agg(
        F.sort_array(F.collect_list(F.struct("grid_col", "other_id", "image", "width_pct"))).alias("cells")
    )
    as_row = F.transform("cells", lambda c: F.struct(c["other_id"].alias("other_id"), c["image"].alias("image"),
                                                       c["width_pct"].alias("width_pct")))
    return (
        row_cells.groupBy("product_id", "source")
        .agg(F.sort_array(F.collect_list(F.struct("grid_row", as_row.alias("cells")))).alias("rows"))
        .select("product_id", "source", F.transform("rows", lambda r: r["cells"]).alias("grid"))
    )


def names_in(names: DataFrame, language_id: int) -> DataFrame:
    """One name row per product in a language (key copies collapse)."""
    return names.where(F.col("language_id") == int(language_id)).dropDuplicates(["product_id"])


def product_cards(recs: DataFrame, names: DataFrame, language_id: int = 1, show_placeholder: bool = True) -> DataFrame:
    """Shown rows with the partner's localized name (null when missing) and
    whether to show an image; added after the top-k cut, so no row is added
    or removed."""
    localized = names_in(names, language_id).select(F.col("product_id").alias("other_id"), "name")
    no_image = F.col("image").isNull() | F.col("image").isin("", "0")
    show = F.lit(True) if show_placeholder else ~no_image
    return recs.join(localized, "other_id", "left").select(
        "product_id", "rank", "other_id", "image", "name", show.alias("show_image"), "source"
    )


def localized_top(pairs: DataFrame, catalog: DataFrame, names: DataFrame, language_id: int = 1, k: int = 6) -> DataFrame:
    """Top-k by affinity where a partner without a name row in the language
    loses its slot (inner join before the cut), with name, model and price."""
    partners = catalog.where(F.col("status") == 1).select(
        F.col("product_id").alias("other_id"), "model", "price"
    ).join(names_in(names, language_id).select(F.col("product_id").alias("other_id"), "name"), "other_id")
    candidates = pairs.join(partners, "other_id")
    window = Window.partitionBy("product_id").orderBy(
        F.col("order_count").desc(), F.col("last_ordered_at").desc(), F.col("other_id").asc()
    )
    return (
        candidates.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)
        .select("product_id", "rank", "other_id", "order_count", "last_ordered_at", "name", "model", "price")
    )


def request_cards(recs: DataFrame, requests: DataFrame, names: DataFrame) -> DataFrame:
    """Cards for each distinct requested (product, language): the product's
    shown list with partner names in that language."""
    asked = request_product_ids(requests).where(F.col("language_id").isNotNull()).select(
        "product_id", F.col("language_id").cast("int").alias("language_id")
    ).distinct()
    localized = names.select(F.col("product_id").alias("other_id"), "language_id", "name").dropDuplicates(
        ["other_id", "language_id"]
    )
    return (
        recs.join(asked, "product_id")
        .join(localized, ["other_id", "language_id"], "left")
        .select("product_id", "language_id", "rank", "other_id", "name", "image", "source")
    )


def top_lists(pairs: DataFrame, catalog: DataFrame, k: int = 6) -> DataFrame:
    """Each anchor's affinity list as an array of partner ids in rank order."""
    ranked = ranked_sellable(pairs, catalog, k, "affinity")
    return ranked.groupBy("product_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "other_id"))), lambda r: r["other_id"]).alias("ids")
    )


def stale_recommendations(old_pairs: DataFrame, new_pairs: DataFrame, catalog: DataFrame, k: int = 6) -> DataFrame:
    """Anchors whose shown affinity list differs between two pair tables; a
    missing list counts as empty."""
    old = top_lists(old_pairs, catalog, k).withColumnRenamed("ids", "old_list")
    new = top_lists(new_pairs, catalog, k).withColumnRenamed("ids", "new_list")
    empty = F.array().cast("array<bigint>")
    joined = old.join(new, "product_id", "full_outer").select(
        "product_id", F.coalesce("old_list", empty).alias("old_list"), F.coalesce("new_list", empty).alias("new_list")
    )
    return joined.where(F.col("old_list") != F.col("new_list"))


def uncovered_products(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sellable products with no sellable partner in the pair table, with
    their number of stored rows (0 when none)."""
    sellable_ids = catalog.where(F.col("status") == 1).select("product_id").distinct()
    covered = sellable_pairs(pairs, catalog).select("product_id").distinct()
    counts = pairs.groupBy("product_id").agg(F.count(F.lit(1)).cast("bigint").alias("stored_pairs"))
    return (
        sellable_ids.join(covered, "product_id", "left_anti")
        .join(counts, "product_id", "left")
        .select("product_id", F.coalesce("stored_pairs", F.lit(0)).cast("bigint").alias("stored_pairs"))
    )
