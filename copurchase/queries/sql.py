"""SQL building blocks shared by the reference statements (DuckDB dialect)."""

# Valid order lines: positive order, line and product ids; the product id is
# the leading ASCII digits of the key; exact copies count once.
VALID_LINES_CTE = """valid_lines AS (
    SELECT DISTINCT orders_products_id AS line_id, orders_id AS order_id,
           TRY_CAST(regexp_extract(products_id, '^([0-9]+)', 1) AS BIGINT) AS product_id
    FROM order_products
    WHERE orders_id >= 1 AND orders_products_id >= 1
      AND TRY_CAST(regexp_extract(products_id, '^([0-9]+)', 1) AS BIGINT) >= 1
)"""

# Order headers that date a pair.
DATED_HEADERS_CTE = """dated_headers AS (
    SELECT orders_id AS order_id, date_purchased AS ordered_at
    FROM shop_orders
    WHERE orders_id >= 1 AND date_purchased IS NOT NULL
)"""



def history_pairs_cte(where: str = "TRUE") -> str:
    """The pair table of the valid, dated lines matching ``where`` (over
    ``v``), written as a self-join with a distinct count (needs valid_lines
    and dated_headers)."""
    return f"""dated_products AS (
    SELECT DISTINCT v.order_id, v.product_id, h.ordered_at
    FROM valid_lines v JOIN dated_headers h ON v.order_id = h.order_id
    WHERE {where}
),
history_pairs AS (
    SELECT a.product_id, b.product_id AS other_id,
           COUNT(DISTINCT a.order_id) AS order_count, MAX(a.ordered_at) AS last_ordered_at
    FROM dated_products a JOIN dated_products b
      ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
)"""


# The pair table of full history.
HISTORY_PAIRS_CTE = history_pairs_cte()

# The stored pair table under the pair column names.
STORED_PAIRS_CTE = """stored AS (
    SELECT products_id AS product_id, also_products_id AS other_id,
           times_purchased AS order_count, last_purchased AS last_ordered_at
    FROM pair_store
)"""

# Sellable partners with their images (needs stored).
SELLABLE_STORED_CTE = """sellable AS (
    SELECT s.product_id, s.other_id, s.order_count, s.last_ordered_at, p.products_image AS image
    FROM stored s JOIN products p ON p.products_id = s.other_id AND p.products_status = 1
)"""

# Valid requested anchors.
REQUESTED_ANCHORS_CTE = """anchors AS (
    SELECT DISTINCT TRY_CAST(regexp_extract(products_id, '^([0-9]+)', 1) AS BIGINT) AS product_id
    FROM page_requests
    WHERE TRY_CAST(regexp_extract(products_id, '^([0-9]+)', 1) AS BIGINT) >= 1
)"""

# Ranking orders, best first, over columns of the pair shape.
AFFINITY_ORDER = "order_count DESC, last_ordered_at DESC, other_id ASC"
RECENCY_ORDER = "last_ordered_at DESC, order_count DESC, other_id ASC"
RANDOM_ORDER = "md5('0:' || CAST(product_id AS VARCHAR) || ':' || CAST(other_id AS VARCHAR)) ASC, other_id ASC"


def top_k_cte(name: str, source: str, order: str, k: int = 6) -> str:
    """``name``: the first k rows per anchor of ``source`` in ``order``."""
    return f"""{name} AS (
    SELECT product_id, CAST(rank AS INTEGER) AS rank, other_id, order_count, last_ordered_at, image
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY {order}) AS rank FROM {source})
    WHERE rank <= {k}
)"""


# History partners of the anchors (needs valid_lines, dated_headers, anchors):
# pairs over full history restricted to anchors, kept when the partner is
# sellable, ranked by recency then partner id, first 6 (no seed: offset 0).
LIVE_CTE = """dated_products AS (
    SELECT DISTINCT v.order_id, v.product_id, h.ordered_at
    FROM valid_lines v JOIN dated_headers h ON v.order_id = h.order_id
),
live_pairs AS (
    SELECT a.product_id, b.product_id AS other_id,
           COUNT(DISTINCT a.order_id) AS order_count, MAX(a.ordered_at) AS last_ordered_at
    FROM dated_products a JOIN dated_products b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    WHERE a.product_id IN (SELECT product_id FROM live_anchors)
    GROUP BY a.product_id, b.product_id
),
live_sellable AS (
    SELECT l.*, p.products_image AS image
    FROM live_pairs l JOIN products p ON p.products_id = l.other_id AND p.products_status = 1
),
live AS (
    SELECT product_id, CAST(rank AS INTEGER) AS rank, other_id, order_count, last_ordered_at, image
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY last_ordered_at DESC, other_id ASC) AS rank
          FROM live_sellable)
    WHERE rank <= 6
)"""

# The default read path for requested anchors (needs stored, sellable,
# anchors, valid_lines, dated_headers): stored affinity lists, history lists
# for anchors without a sellable stored pair, then the gate (minimum 1).
RECOMMEND_WITH_FALLBACK_CTE = f"""anchored AS (
    SELECT * FROM sellable WHERE product_id IN (SELECT product_id FROM anchors)
),
{top_k_cte("stored_top", "anchored", AFFINITY_ORDER)},
live_anchors AS (
    SELECT product_id FROM anchors a WHERE NOT EXISTS (SELECT 1 FROM sellable s WHERE s.product_id = a.product_id)
),
{LIVE_CTE},
recs AS (
    SELECT *, 'pair_table' AS source FROM stored_top
    UNION ALL
    SELECT *, 'stock_fallback' AS source FROM live
)"""

# Valid diagnostic events, one per distinct line text (smallest line id and
# its host): complete JSON objects with a string ts (ISO-8601 with offset)
# and a string event.
LOG_EVENTS_CTE = r"""first_lines AS (
    SELECT line, MIN(line_id) AS line_id FROM debug_log GROUP BY line
),
candidates AS (
    SELECT f.line_id, l.host, f.line FROM first_lines f JOIN debug_log l ON l.line_id = f.line_id
    WHERE json_valid(f.line) AND json_type(f.line) = 'OBJECT'
      AND json_type(f.line, '$.ts') = 'VARCHAR' AND json_type(f.line, '$.event') = 'VARCHAR'
),
events AS (
    SELECT line_id, host, TRY_CAST(json_extract_string(line, '$.ts') AS TIMESTAMPTZ) AS ts,
           json_extract_string(line, '$.event') AS event,
           TRY_CAST(json_extract_string(line, '$.products_id') AS BIGINT) AS product_id,
           TRY_CAST(json_extract_string(line, '$.orders_id') AS BIGINT) AS order_id,
           json_extract_string(line, '$.source') AS source,
           json_extract_string(line, '$.ranking') AS ranking,
           TRY_CAST(json_extract_string(line, '$.rows') AS BIGINT) AS rows,
           TRY_CAST(json_extract_string(line, '$.ms') AS DOUBLE) AS ms
    FROM candidates
    WHERE regexp_matches(json_extract_string(line, '$.ts'),
                         '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$')
      AND TRY_CAST(json_extract_string(line, '$.ts') AS TIMESTAMPTZ) IS NOT NULL
)"""

# Valid captured lines at their first arrival (one per line id).
FEED_LINES_CTE = """deliveries AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY orders_products_id ORDER BY received_at, event_id) AS arrival
    FROM line_feed
    WHERE orders_id >= 1 AND orders_products_id >= 1
      AND TRY_CAST(regexp_extract(products_id, '^([0-9]+)', 1) AS BIGINT) >= 1
),
feed_lines AS (
    SELECT orders_products_id AS line_id, orders_id AS order_id,
           TRY_CAST(regexp_extract(products_id, '^([0-9]+)', 1) AS BIGINT) AS product_id, ordered_at, received_at
    FROM deliveries WHERE arrival = 1
)"""


def feed_pairs_cte(where: str = "TRUE") -> str:
    """``feed_pairs``: the pair table of the valid feed lines matching
    ``where`` (needs feed_lines)."""
    return f"""feed_products AS (
    SELECT DISTINCT order_id, product_id, ordered_at FROM feed_lines WHERE {where}
),
feed_pairs AS (
    SELECT a.product_id, b.product_id AS other_id, COUNT(DISTINCT a.order_id) AS order_count,
           MAX(a.ordered_at) AS last_ordered_at
    FROM feed_products a JOIN feed_products b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
)"""
