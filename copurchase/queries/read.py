"""Reading recommendations: ranked lists, fallback, gate, grid and cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from copurchase.operators import ranking, serving
from copurchase.operators.pairs import build_pairs, merge_pairs
from copurchase.queries.sql import (
    AFFINITY_ORDER,
    DATED_HEADERS_CTE,
    HISTORY_PAIRS_CTE,
    LIVE_CTE,
    RANDOM_ORDER,
    RECENCY_ORDER,
    RECOMMEND_WITH_FALLBACK_CTE,
    REQUESTED_ANCHORS_CTE,
    SELLABLE_STORED_CTE,
    STORED_PAIRS_CTE,
    VALID_LINES_CTE,
    top_k_cte,
)
from copurchase.sources.shop import ShopTables

REC_SQL_COLUMNS = "product_id, rank, other_id, order_count, last_ordered_at, image, source"


def lookup_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pairs of the products that page requests asked for."""
    tables = ShopTables(spark, folder)
    return ranking.lookup_pairs(tables.stored_pairs(), serving.anchor_ids(tables.requests()))


LOOKUP_PAIRS_SQL = f"""
WITH {STORED_PAIRS_CTE}, {REQUESTED_ANCHORS_CTE}
SELECT product_id, other_id, order_count, last_ordered_at FROM stored
WHERE product_id IN (SELECT product_id FROM anchors)
"""


def sellable_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pairs whose recommended product is sellable, with its image."""
    tables = ShopTables(spark, folder)
    return ranking.sellable_pairs(tables.stored_pairs(), tables.catalog())


SELLABLE_PAIRS_SQL = f"""
WITH {STORED_PAIRS_CTE}, {SELLABLE_STORED_CTE}
SELECT product_id, other_id, order_count, last_ordered_at, image FROM sellable
"""


def _top(spark: SparkSession, folder: str, ranking_name: str, k: int, seed: int = 0) -> DataFrame:
    tables = ShopTables(spark, folder)
    return ranking.ranked_sellable(tables.stored_pairs(), tables.catalog(), k, ranking_name, seed)


def top_affinity(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """Every anchor's k sellable partners most often bought with it."""
    return _top(spark, folder, "affinity", k)


TOP_AFFINITY_SQL = f"""
WITH {STORED_PAIRS_CTE}, {SELLABLE_STORED_CTE}, {top_k_cte("top", "sellable", AFFINITY_ORDER)}
SELECT * FROM top
"""


def history_top_affinity(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """For every product, its k sellable partners most often bought with it,
    computed from order history (no stored table): build, sellable filter,
    per-anchor top-k in one plan."""
    tables = ShopTables(spark, folder)
    return ranking.ranked_from_history(tables.lines(), tables.headers(), tables.catalog(), k, "affinity")


def _history_top_sql() -> str:
    return f"""
WITH {VALID_LINES_CTE}, {DATED_HEADERS_CTE}, {HISTORY_PAIRS_CTE},
sellable AS (
    SELECT h.*, p.products_image AS image
    FROM history_pairs h JOIN products p ON p.products_id = h.other_id AND p.products_status = 1
),
{top_k_cte("top", "sellable", AFFINITY_ORDER)}
SELECT * FROM top
"""


HISTORY_TOP_AFFINITY_SQL = _history_top_sql()


def top_recency(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """Every anchor's k sellable partners most recently bought with it."""
    return _top(spark, folder, "recency", k)


TOP_RECENCY_SQL = f"""
WITH {STORED_PAIRS_CTE}, {SELLABLE_STORED_CTE}, {top_k_cte("top", "sellable", RECENCY_ORDER)}
SELECT * FROM top
"""


def top_random(spark: SparkSession, folder: str, k: int = 6, seed: int = 0) -> DataFrame:
    """Every anchor's seeded random choice of k sellable partners."""
    return _top(spark, folder, "random", k, seed)


TOP_RANDOM_SQL = f"""
WITH {STORED_PAIRS_CTE}, {SELLABLE_STORED_CTE}, {top_k_cte("top", "sellable", RANDOM_ORDER)}
SELECT * FROM top
"""


def recommend_one_product(spark: SparkSession, folder: str, product_id: int = 17, k: int = 6,
                          ranking_name: str = "affinity") -> DataFrame:
    """The per-page read for one anchor from the stored table."""
    tables = ShopTables(spark, folder)
    return ranking.recommend_one(tables.stored_pairs(), tables.catalog(), product_id, k, ranking_name)


RECOMMEND_ONE_PRODUCT_SQL = f"""
WITH {STORED_PAIRS_CTE}, {SELLABLE_STORED_CTE}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY {AFFINITY_ORDER}) AS INTEGER) AS rank,
       other_id, order_count, last_ordered_at, image
FROM sellable WHERE product_id = 17
ORDER BY {AFFINITY_ORDER} LIMIT 6
"""


def live_recommend(spark: SparkSession, folder: str, k: int = 6, seed: int | None = None) -> DataFrame:
    """Requested anchors answered from order history, without a pair table."""
    tables = ShopTables(spark, folder)
    return serving.live_recommend(tables.lines(), tables.headers(), tables.catalog(),
                                  serving.anchor_ids(tables.requests()), k, seed)


LIVE_RECOMMEND_SQL = f"""
WITH {VALID_LINES_CTE}, {DATED_HEADERS_CTE}, {REQUESTED_ANCHORS_CTE},
live_anchors AS (SELECT product_id FROM anchors), {LIVE_CTE}
SELECT * FROM live
"""


def live_recommend_seeded(spark: SparkSession, folder: str, k: int = 6, seed: int = 7) -> DataFrame:
    """Requested anchors answered from history with a seeded offset into the
    date-sorted partner list: a repeatable stand-in for a random cursor."""
    tables = ShopTables(spark, folder)
    return serving.live_recommend(tables.lines(), tables.headers(), tables.catalog(),
                                  serving.anchor_ids(tables.requests()), k, seed)


LIVE_RECOMMEND_SEEDED_SQL = f"""
WITH {VALID_LINES_CTE}, {DATED_HEADERS_CTE}, {REQUESTED_ANCHORS_CTE},
live_anchors AS (SELECT product_id FROM anchors), {LIVE_CTE},
positioned AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY last_ordered_at DESC, other_id ASC) AS position,
           COUNT(*) OVER (PARTITION BY product_id) AS n,
           ('0x' || substr(md5('7:' || CAST(product_id AS VARCHAR)), 1, 8))::BIGINT AS h
    FROM live_sellable
)
SELECT product_id, CAST(position - h % (greatest(n - 6, 0) + 1) AS INTEGER) AS rank, other_id, order_count,
       last_ordered_at, image
FROM positioned
WHERE position > h % (greatest(n - 6, 0) + 1) AND position <= h % (greatest(n - 6, 0) + 1) + 6
"""


def _recommend(spark: SparkSession, folder: str, **options) -> DataFrame:
    tables = ShopTables(spark, folder)
    return serving.recommend(tables.stored_pairs(), tables.catalog(), serving.anchor_ids(tables.requests()),
                             tables.lines(), tables.headers(), **options)


def recommend_with_fallback(spark: SparkSession, folder: str, ranking_name: str = "Affinity", k: int = 6,
                            min_display: int = 1, columns: int = 3) -> DataFrame:
    """Whole read path for requested products: stored list, history
    fallback for empty lists, display gate."""
    return _recommend(spark, folder, ranking=ranking_name, k=k, min_display=min_display, columns=columns)


RECOMMEND_WITH_FALLBACK_SQL = f"""
WITH {STORED_PAIRS_CTE}, {SELLABLE_STORED_CTE}, {REQUESTED_ANCHORS_CTE}, {VALID_LINES_CTE}, {DATED_HEADERS_CTE},
{RECOMMEND_WITH_FALLBACK_CTE}
SELECT {REC_SQL_COLUMNS} FROM recs
"""


def recommend_disabled(spark: SparkSession, folder: str, min_display: int = 1, columns: int = 3) -> DataFrame:
    """Read path with the pair table switched off: all answers from history."""
    return _recommend(spark, folder, enabled=False, min_display=min_display, columns=columns)


RECOMMEND_DISABLED_SQL = f"""
WITH {VALID_LINES_CTE}, {DATED_HEADERS_CTE}, {REQUESTED_ANCHORS_CTE},
live_anchors AS (SELECT product_id FROM anchors), {LIVE_CTE}
SELECT product_id, rank, other_id, order_count, last_ordered_at, image, 'disabled' AS source FROM live
"""


def recommend_no_fallback(spark: SparkSession, folder: str, min_display: int = 1, columns: int = 3) -> DataFrame:
    """Read path with fallback off: only stored pairs are shown."""
    return _recommend(spark, folder, fallback=False, min_display=min_display, columns=columns)


RECOMMEND_NO_FALLBACK_SQL = f"""
WITH {STORED_PAIRS_CTE}, {SELLABLE_STORED_CTE}, {REQUESTED_ANCHORS_CTE},
anchored AS (SELECT * FROM sellable WHERE product_id IN (SELECT product_id FROM anchors)),
{top_k_cte("top", "anchored", AFFINITY_ORDER)}
SELECT {REC_SQL_COLUMNS} FROM (SELECT *, 'pair_table' AS source FROM top)
"""


def display_gate(spark: SparkSession, folder: str, min_display: int = 1, columns: int = 3, k: int = 6) -> DataFrame:
    """Affinity lists with the display gate applied."""
    return serving.display_gate(top_affinity(spark, folder, k), min_display, columns)


DISPLAY_GATE_SQL = f"""
WITH {STORED_PAIRS_CTE}, {SELLABLE_STORED_CTE}, {top_k_cte("top", "sellable", AFFINITY_ORDER)}
SELECT * FROM top WHERE product_id IN (SELECT product_id FROM top GROUP BY product_id HAVING COUNT(*) >= 1)
"""


def grid_layout(spark: SparkSession, folder: str, columns: int = 3) -> DataFrame:
    """Grid cells for the default read path's shown rows."""
    recs = recommend_with_fallback(spark, folder, columns=columns)
    return serving.grid_layout(recs, columns).select("product_id", "rank", "other_id", "grid_row", "grid_col", "width_pct")


GRID_LAYOUT_SQL = f"""
WITH {STORED_PAIRS_CTE}, {SELLABLE_STORED_CTE}, {REQUESTED_ANCHORS_CTE}, {VALID_LINES_CTE}, {DATED_HEADERS_CTE},
{RECOMMEND_WITH_FALLBACK_CTE},
sized AS (SELECT *, COUNT(*) OVER (PARTITION BY product_id) AS n FROM recs)
SELECT product_id, rank, other_id, CAST((rank - 1) // 3 AS INTEGER) AS grid_row,
       CAST((rank - 1) % 3 AS INTEGER) AS grid_col, CAST(floor(100 / least(n, 3)) AS INTEGER) AS width_pct
FROM sized
"""


def nested_grid(spark: SparkSession, folder: str, columns: int = 3) -> DataFrame:
    """One nested grid value per shown anchor, for a serving store."""
    recs = recommend_with_fallback(spark, folder, columns=columns)
    return serving.nested_grid(serving.grid_layout(recs, columns))


NESTED_GRID_SQL = f"""
WITH {STORED_PAIRS_CTE}, {SELLABLE_STORED_CTE}, {REQUESTED_ANCHORS_CTE}, {VALID_LINES_CTE}, {DATED_HEADERS_CTE},
{RECOMMEND_WITH_FALLBACK_CTE},
cells AS (
    SELECT product_id, source, (rank - 1) // 3 AS grid_row, (rank - 1) % 3 AS grid_col, other_id, image,
           CAST(floor(100 / least(COUNT(*) OVER (PARTITION BY product_id), 3)) AS INTEGER) AS width_pct
    FROM recs
),
grid_rows AS (
    SELECT product_id, source, grid_row,
           list({{'other_id': other_id, 'image': image, 'width_pct': width_pct}} ORDER BY grid_col) AS cells
    FROM cells GROUP BY product_id, source, grid_row
)
SELECT product_id, source, list(cells ORDER BY grid_row) AS grid FROM grid_rows GROUP BY product_id, source
"""


def product_cards(spark: SparkSession, folder: str, language_id: int = 1, show_placeholder: bool = True) -> DataFrame:
    """Shown rows with localized names and an image flag."""
    recs = recommend_with_fallback(spark, folder)
    return serving.product_cards(recs, ShopTables(spark, folder).names(), language_id, show_placeholder)


PRODUCT_CARDS_SQL = f"""
WITH {STORED_PAIRS_CTE}, {SELLABLE_STORED_CTE}, {REQUESTED_ANCHORS_CTE}, {VALID_LINES_CTE}, {DATED_HEADERS_CTE},
{RECOMMEND_WITH_FALLBACK_CTE},
names AS (SELECT DISTINCT products_id, products_name FROM product_names WHERE language_id = 1)
SELECT r.product_id, r.rank, r.other_id, r.image, n.products_name AS name, TRUE AS show_image, r.source
FROM recs r LEFT JOIN names n ON n.products_id = r.other_id
"""


def localized_top(spark: SparkSession, folder: str, language_id: int = 1, k: int = 6) -> DataFrame:
    """Affinity top-k where partners without a name in the language lose
    their slot, with name, model and price."""
    tables = ShopTables(spark, folder)
    return serving.localized_top(tables.stored_pairs(), tables.catalog(), tables.names(), language_id, k)


LOCALIZED_TOP_SQL = f"""
WITH {STORED_PAIRS_CTE},
names AS (SELECT DISTINCT products_id, products_name FROM product_names WHERE language_id = 1),
candidates AS (
    SELECT s.*, n.products_name AS name, p.products_model AS model, p.products_price AS price
    FROM stored s JOIN products p ON p.products_id = s.other_id AND p.products_status = 1
    JOIN names n ON n.products_id = s.other_id
)
SELECT product_id, CAST(rank AS INTEGER) AS rank, other_id, order_count, last_ordered_at, name, model, price
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY {AFFINITY_ORDER}) AS rank FROM candidates)
WHERE rank <= 6
"""


def requested_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose pages asked for recommendations, with counts and times."""
    return serving.requested_anchors(ShopTables(spark, folder).requests())


REQUESTED_ANCHORS_SQL = """
WITH r AS (
    SELECT TRY_CAST(regexp_extract(products_id, '^([0-9]+)', 1) AS BIGINT) AS product_id, session_id, requested_at
    FROM page_requests
)
SELECT product_id, CAST(COUNT(*) AS BIGINT) AS requests, CAST(COUNT(DISTINCT session_id) AS BIGINT) AS sessions,
       MIN(requested_at) AS first_at, MAX(requested_at) AS last_at
FROM r WHERE product_id >= 1 GROUP BY product_id
"""


def serving_audit(spark: SparkSession, folder: str, enabled: bool = True, fallback: bool = True,
                  ranking_name: str = "Affinity", k: int = 6) -> DataFrame:
    """One render event per requested product: serving source and row count
    before the display gate."""
    tables = ShopTables(spark, folder)
    anchors = serving.anchor_ids(tables.requests())
    ungated = serving.recommend_ungated(tables.stored_pairs(), tables.catalog(), anchors, tables.lines(),
                                        tables.headers(), ranking=ranking_name, k=k, enabled=enabled, fallback=fallback)
    return serving.serving_audit(anchors, ungated, ranking=ranking_name, enabled=enabled, fallback=fallback)


SERVING_AUDIT_SQL = f"""
WITH {STORED_PAIRS_CTE}, {SELLABLE_STORED_CTE}, {REQUESTED_ANCHORS_CTE}, {VALID_LINES_CTE}, {DATED_HEADERS_CTE},
{RECOMMEND_WITH_FALLBACK_CTE},
counts AS (SELECT product_id, COUNT(*) AS n FROM recs GROUP BY product_id),
covered AS (SELECT DISTINCT product_id FROM sellable)
SELECT 'render' AS event, a.product_id,
       CASE WHEN a.product_id IN (SELECT product_id FROM covered) THEN 'pair_table' ELSE 'stock_fallback' END AS source,
       'Affinity' AS ranking, CAST(COALESCE(c.n, 0) AS BIGINT) AS rows
FROM anchors a LEFT JOIN counts c ON c.product_id = a.product_id
"""


def request_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Localized cards for each requested product and language."""
    tables = ShopTables(spark, folder)
    recs = recommend_with_fallback(spark, folder)
    return serving.request_cards(recs, tables.requests(), tables.names())


REQUEST_CARDS_SQL = f"""
WITH {STORED_PAIRS_CTE}, {SELLABLE_STORED_CTE}, {REQUESTED_ANCHORS_CTE}, {VALID_LINES_CTE}, {DATED_HEADERS_CTE},
{RECOMMEND_WITH_FALLBACK_CTE},
asked AS (
    SELECT DISTINCT TRY_CAST(regexp_extract(products_id, '^([0-9]+)', 1) AS BIGINT) AS product_id, language_id
    FROM page_requests
    WHERE TRY_CAST(regexp_extract(products_id, '^([0-9]+)', 1) AS BIGINT) >= 1 AND language_id IS NOT NULL
),
names AS (SELECT DISTINCT products_id, language_id, products_name FROM product_names)
SELECT r.product_id, a.language_id, r.rank, r.other_id, n.products_name AS name, r.image, r.source
FROM recs r JOIN asked a ON a.product_id = r.product_id
LEFT JOIN names n ON n.products_id = r.other_id AND n.language_id = a.language_id
"""


def uncovered_products(spark: SparkSession, folder: str) -> DataFrame:
    """Sellable products without a sellable stored partner."""
    tables = ShopTables(spark, folder)
    return serving.uncovered_products(tables.stored_pairs(), tables.catalog())


UNCOVERED_PRODUCTS_SQL = f"""
WITH {STORED_PAIRS_CTE}, {SELLABLE_STORED_CTE},
sellable_ids AS (SELECT DISTINCT products_id AS product_id FROM products WHERE products_status = 1),
counts AS (SELECT product_id, COUNT(*) AS n FROM stored GROUP BY product_id)
SELECT s.product_id, CAST(COALESCE(c.n, 0) AS BIGINT) AS stored_pairs
FROM sellable_ids s LEFT JOIN counts c ON c.product_id = s.product_id
WHERE s.product_id NOT IN (SELECT product_id FROM sellable)
"""


def stale_recommendations(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """Anchors whose shown list changes once newer history is folded in."""
    tables = ShopTables(spark, folder)
    stored = tables.stored_pairs()
    merged = merge_pairs(stored, build_pairs(tables.lines(), tables.headers()))
    return serving.stale_recommendations(stored, merged, tables.catalog(), k)


def _stale_sql() -> str:
    return f"""
WITH {VALID_LINES_CTE}, {DATED_HEADERS_CTE}, {HISTORY_PAIRS_CTE}, {STORED_PAIRS_CTE},
merged AS (
    SELECT product_id, other_id, SUM(order_count) AS order_count, MAX(last_ordered_at) AS last_ordered_at
    FROM (SELECT * FROM stored UNION ALL SELECT product_id, other_id, order_count, last_ordered_at FROM history_pairs)
    GROUP BY product_id, other_id
),
old_sellable AS (
    SELECT s.* FROM stored s JOIN products p ON p.products_id = s.other_id AND p.products_status = 1
),
new_sellable AS (
    SELECT m.* FROM merged m JOIN products p ON p.products_id = m.other_id AND p.products_status = 1
),
old_ranked AS (
    SELECT product_id, other_id, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY {AFFINITY_ORDER}) AS rank
    FROM old_sellable
),
new_ranked AS (
    SELECT product_id, other_id, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY {AFFINITY_ORDER}) AS rank
    FROM new_sellable
),
old_lists AS (SELECT product_id, list(other_id ORDER BY rank) AS ids FROM old_ranked WHERE rank <= 6 GROUP BY product_id),
new_lists AS (SELECT product_id, list(other_id ORDER BY rank) AS ids FROM new_ranked WHERE rank <= 6 GROUP BY product_id)
SELECT COALESCE(o.product_id, n.product_id) AS product_id,
       COALESCE(o.ids, CAST([] AS BIGINT[])) AS old_list, COALESCE(n.ids, CAST([] AS BIGINT[])) AS new_list
FROM old_lists o FULL OUTER JOIN new_lists n ON o.product_id = n.product_id
WHERE COALESCE(o.ids, CAST([] AS BIGINT[])) <> COALESCE(n.ids, CAST([] AS BIGINT[]))
"""


STALE_RECOMMENDATIONS_SQL = _stale_sql()
