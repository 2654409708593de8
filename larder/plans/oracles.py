"""DuckDB SQL that states what the pipeline queries return, for tests.

Each query's SQL reads the source tables as views under their own names.
The shared pieces (decoding messages, the fact tables) are spelled once as
constants and composed into each query's SQL.
"""

from __future__ import annotations


def _text(field: str) -> str:
    """A JSON field as text: strings as is, other values as JSON text, null as NULL."""
    return (f"CASE json_type(j->'{field}') WHEN 'VARCHAR' THEN j->>'{field}' "
            f"WHEN 'NULL' THEN NULL ELSE (j->'{field}')::VARCHAR END")


def _etext(field: str) -> str:
    return (f"CASE json_type(e->'{field}') WHEN 'VARCHAR' THEN e->>'{field}' "
            f"WHEN 'NULL' THEN NULL ELSE (e->'{field}')::VARCHAR END")


NUMERIC_JSON = "('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')"


def _money(expr: str, precision: int = 10) -> str:
    """Round half up to cents from the number's shortest text; NULL when it does not fit."""
    return f"TRY_CAST(round(TRY_CAST(({expr})::VARCHAR AS DECIMAL(38,10)), 2) AS DECIMAL({precision},2))"


BRONZE_ORDERS = f"""
SELECT {_text('order_id')} AS order_id,
       {_text('timestamp')} AS order_timestamp,
       {_text('restaurant_id')} AS restaurant_id,
       {_text('customer_id')} AS customer_id,
       {_text('order_type')} AS order_type,
       {_text('items')} AS items,
       CASE WHEN json_type(j->'total_amount') IN {NUMERIC_JSON}
            THEN (j->>'total_amount')::DOUBLE END AS total_amount,
       {_text('payment_method')} AS payment_method,
       {_text('order_status')} AS order_status
FROM (SELECT CASE WHEN json_valid(s) AND json_type(s::JSON) = 'OBJECT' THEN s::JSON END AS j
      FROM (SELECT TRY(decode(value)) AS s FROM order_messages))
"""

ISO = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$"
ZONE = r"(Z|[+-]\d{2}:\d{2})$"

# Parsed order time as a UTC wall-clock TIMESTAMP (no zone attached).
PARSED_TS = (f"timezone('UTC', CASE WHEN regexp_matches(order_timestamp, '{ISO}') THEN TRY_CAST("
             f"CASE WHEN regexp_matches(order_timestamp, '{ZONE}') THEN order_timestamp "
             f"ELSE order_timestamp || 'Z' END AS TIMESTAMPTZ) END)")

ITEM_LIST = """
CASE WHEN json_valid(items) THEN
  CASE json_type(items::JSON)
    WHEN 'OBJECT' THEN [items::JSON]
    WHEN 'ARRAY' THEN CASE WHEN len(list_filter(json_extract(items, '$[*]'),
                                                lambda x: json_type(x) <> 'OBJECT')) = 0
                           THEN json_extract(items, '$[*]') END
  END
END"""

SHAPED_ORDERS = f"""
SELECT order_id, ts AS order_timestamp,
       ts::DATE AS order_date,
       hour(ts)::INTEGER AS order_hour,
       dayname(ts) AS day_of_week,
       dayofweek(ts) IN (0, 6) AS is_weekend,
       restaurant_id, customer_id, order_type,
       len({ITEM_LIST})::INTEGER AS item_count,
       {_money('total_amount')} AS total_amount,
       payment_method, order_status
FROM (SELECT *, {PARSED_TS} AS ts FROM ({BRONZE_ORDERS}))
"""

ORDER_RULES = {
    "valid_order_id": "order_id IS NOT NULL",
    "valid_order_timestamp": "order_timestamp IS NOT NULL",
    "valid_customer_id": "customer_id IS NOT NULL",
    "valid_restaurant_id": "restaurant_id IS NOT NULL",
    "valid_item_count": "item_count > 0",
    "valid_order_status": "order_status IN ('completed', 'pending', 'ready', 'delivered', "
                          "'preparing', 'confirmed')",
    "valid_payment_method": "payment_method IN ('cash', 'card', 'wallet')",
    "valid_amount": "total_amount > 0",
}

FACT_ORDERS = (f"SELECT * FROM ({SHAPED_ORDERS}) WHERE "
               + " AND ".join(f"coalesce({r}, false)" for r in ORDER_RULES.values()))

FACT_ORDER_ITEMS = f"""
SELECT * FROM (
  SELECT order_id, {_etext('item_id')} AS item_id, restaurant_id, order_timestamp,
         order_timestamp::DATE AS order_date,
         {_etext('name')} AS item_name, {_etext('category')} AS category,
         CASE WHEN json_type(e->'quantity') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(e->>'quantity' AS INTEGER) END AS quantity,
         CASE WHEN json_type(e->'unit_price') IN {NUMERIC_JSON}
              THEN {_money("e->>'unit_price'")} END AS unit_price,
         CASE WHEN json_type(e->'subtotal') IN {NUMERIC_JSON}
              THEN {_money("e->>'subtotal'")} END AS subtotal
  FROM (SELECT order_id, restaurant_id, {PARSED_TS} AS order_timestamp,
               unnest({ITEM_LIST}) AS e
        FROM ({BRONZE_ORDERS})))
WHERE coalesce(order_id IS NOT NULL AND order_timestamp IS NOT NULL AND item_id IS NOT NULL
               AND restaurant_id IS NOT NULL AND quantity > 0 AND unit_price > 0
               AND subtotal > 0, false)
"""


def _mean_half_up(total: str, n: str, precision: int = 10) -> str:
    """Exact mean of a cents-valued sum, rounded half up, from integer arithmetic."""
    cents = f"(({total}) * 100)::HUGEINT"
    return (f"CASE WHEN ({n}) > 0 THEN (((2 * {cents} + ({n})) // (2 * ({n})))::DECIMAL(38,0)"
            f" / 100)::DECIMAL({precision},2) END")


SALES_SUMMARY = f"""
SELECT order_date,
       count(DISTINCT order_id)::BIGINT AS total_orders,
       sum(total_amount)::DECIMAL(18,2) AS total_revenue,
       {_mean_half_up('sum(total_amount)', 'count(total_amount)')} AS avg_order_value,
       count(DISTINCT customer_id)::BIGINT AS unique_customers,
       count(DISTINCT restaurant_id)::BIGINT AS unique_restaurants,
       count_if(order_type = 'dine_in')::BIGINT AS dine_in_orders,
       count_if(order_type = 'takeaway')::BIGINT AS takeaway_orders,
       count_if(order_type = 'delivery')::BIGINT AS delivery_orders
FROM ({FACT_ORDERS})
GROUP BY order_date
"""

IN_RANGE = "order_date BETWEEN DATE '2025-04-01' AND DATE '2025-09-30'"

EXPECTATION_METRICS = " UNION ALL ".join(
    f"SELECT '{name}' AS rule, count_if(coalesce({rule}, false))::BIGINT AS passed, "
    f"count_if(NOT coalesce({rule}, false))::BIGINT AS failed FROM ({SHAPED_ORDERS})"
    for name, rule in ORDER_RULES.items())

SALES_KPIS = f"""
SELECT count(DISTINCT order_id)::BIGINT AS total_orders,
       coalesce(sum(total_amount), 0)::DECIMAL(18,2) AS total_revenue,
       {_mean_half_up('coalesce(sum(total_amount), 0)', 'count(DISTINCT order_id)', 18)}
         AS average_order_value,
       count(DISTINCT customer_id)::BIGINT AS unique_customers
FROM ({FACT_ORDERS}) WHERE {IN_RANGE}
"""

ACTIVE_CUSTOMERS = f"""
SELECT count(DISTINCT customer_id)::BIGINT AS active_customers
FROM ({FACT_ORDERS})
WHERE order_date BETWEEN DATE '2025-07-03' AND DATE '2025-09-30'
"""

DAILY_SALES = f"""
SELECT order_date, total_revenue, total_orders FROM ({SALES_SUMMARY}) WHERE {IN_RANGE}
"""

BEST_SELLING_ITEMS = f"""
SELECT row_number() OVER (ORDER BY quantity DESC, item_name)::INTEGER AS rank, item_name, quantity
FROM (SELECT item_name, sum(quantity)::BIGINT AS quantity FROM ({FACT_ORDER_ITEMS})
      WHERE {IN_RANGE} AND item_name IS NOT NULL GROUP BY item_name)
ORDER BY quantity DESC, item_name LIMIT 10
"""

ORDERS_BY_WEEKDAY = f"""
SELECT day_of_week, count(DISTINCT order_id)::BIGINT AS orders
FROM ({FACT_ORDERS}) WHERE {IN_RANGE} GROUP BY day_of_week
"""

PEAK_HOURS = f"""
SELECT day_of_week, order_hour, count(DISTINCT order_id)::BIGINT AS orders
FROM ({FACT_ORDERS}) WHERE {IN_RANGE} GROUP BY day_of_week, order_hour
"""

REVENUE_BY_ORDER_TYPE = f"""
SELECT order_type, sum(total_amount)::DECIMAL(18,2) AS revenue,
       count(DISTINCT order_id)::BIGINT AS orders
FROM ({FACT_ORDERS}) WHERE {IN_RANGE} GROUP BY order_type
"""

REVENUE_BY_CATEGORY = f"""
SELECT category, sum(subtotal)::DECIMAL(18,2) AS revenue
FROM ({FACT_ORDER_ITEMS}) WHERE {IN_RANGE} GROUP BY category
"""

CHOSEN = """(SELECT restaurant_id FROM restaurants
  WHERE trim(name) = (SELECT trim(name) FROM restaurants WHERE restaurant_id = 'REST-QAS-001'))"""

RATED_CHOSEN = f"(SELECT * FROM reviews WHERE rating >= 0 AND restaurant_id IN {CHOSEN})"

SENTIMENT = ("CASE WHEN rating >= 4 THEN 'positive' WHEN rating = 3 THEN 'neutral' "
             "WHEN rating IS NOT NULL THEN 'negative' END")

# Issue words of the stand-in scorer, as in the library.
ISSUE_WORDS = {
    "delivery": ["late", "delivery", "driver"],
    "food_quality": ["cold", "undercooked", "stale", "burnt", "oily"],
    "pricing": ["expensive", "overpriced", "price"],
    "portion_size": ["portion", "tiny", "small"],
}


def _flag(words: list[str]) -> str:
    listed = ", ".join(f"'{w}'" for w in words)
    return (f"len(list_intersect(regexp_split_to_array(lower(coalesce(review_text, '')), "
            f"'[^[:alpha:]]+'), [{listed}])) > 0")


FACT_REVIEWS_CORE = f"""
SELECT review_id, order_id, customer_id, restaurant_id, rating, review_text,
       {SENTIMENT} AS sentiment,
       {', '.join(f'{_flag(w)} AS issue_{i}' for i, w in ISSUE_WORDS.items())},
       review_timestamp
FROM reviews WHERE rating >= 0
"""

FACT_REVIEWS_CHOSEN = f"(SELECT * FROM ({FACT_REVIEWS_CORE}) WHERE restaurant_id IN {CHOSEN})"

REVIEW_VOLUME = f"""
SELECT date_trunc('month', timezone('UTC', review_timestamp))::DATE AS month,
       count(*)::BIGINT AS reviews
FROM {RATED_CHOSEN} GROUP BY 1
"""

AVERAGE_RATING = f"""
SELECT count(*)::BIGINT AS reviews, {_mean_half_up('sum(rating)', 'count(*)')} AS avg_rating
FROM {RATED_CHOSEN}
"""

RESTAURANT_CITY = f"SELECT restaurant_id, city FROM restaurants WHERE restaurant_id IN {CHOSEN}"

REVIEW_SENTIMENT_COUNTS = f"""
SELECT count_if(sentiment = 'positive')::BIGINT AS positive_reviews,
       count_if(sentiment = 'neutral')::BIGINT AS neutral_reviews,
       count_if(sentiment = 'negative')::BIGINT AS negative_reviews
FROM {FACT_REVIEWS_CHOSEN}
"""

SENTIMENT_TREND = f"""
SELECT date_trunc('month', timezone('UTC', review_timestamp))::DATE AS month, sentiment,
       count(*)::BIGINT AS reviews
FROM {FACT_REVIEWS_CHOSEN} GROUP BY 1, 2
"""

RATING_DISTRIBUTION = f"""
SELECT rating, count(*)::BIGINT AS reviews FROM {RATED_CHOSEN} GROUP BY rating
"""

ISSUE_CATEGORIES = " UNION ALL ".join(
    f"SELECT '{i}' AS issue, count_if(issue_{i})::BIGINT AS reviews FROM {FACT_REVIEWS_CHOSEN}"
    for i in ISSUE_WORDS)

RECENT_REVIEWS = f"""
SELECT sentiment, rank, review_id, timezone('UTC', review_timestamp) AS review_timestamp,
       rating, review_text FROM (
  SELECT *, row_number() OVER (PARTITION BY sentiment
                               ORDER BY review_timestamp DESC NULLS LAST, review_id)::INTEGER AS rank
  FROM {FACT_REVIEWS_CHOSEN} WHERE sentiment IN ('positive', 'negative'))
WHERE rank <= 10
"""

RESTAURANT_REVIEWS = f"""
SELECT r.restaurant_id, r.name AS restaurant_name, r.city,
       coalesce(a.total_reviews, 0)::BIGINT AS total_reviews,
       coalesce(a.avg_rating, 0)::DECIMAL(10,2) AS avg_rating,
       {', '.join(f'coalesce(a.rating_{k}_count, 0)::BIGINT AS rating_{k}_count' for k in (5, 4, 3, 2, 1))},
       {', '.join(f'coalesce(a.sentiment_{s}_count, 0)::BIGINT AS sentiment_{s}_count' for s in ('positive', 'neutral', 'negative'))}
FROM restaurants r LEFT JOIN (
  SELECT restaurant_id, count(*) AS total_reviews,
         {_mean_half_up('sum(rating)', 'count(rating)')} AS avg_rating,
         {', '.join(f'count_if(rating = {k}) AS rating_{k}_count' for k in (5, 4, 3, 2, 1))},
         {', '.join(f"count_if(sentiment = '{s}') AS sentiment_{s}_count" for s in ('positive', 'neutral', 'negative'))}
  FROM ({FACT_REVIEWS_CORE}) GROUP BY restaurant_id) a USING (restaurant_id)
"""

CUSTOMER_360 = f"""
WITH f AS ({FACT_ORDERS}), i AS ({FACT_ORDER_ITEMS}),
stats AS (
  SELECT customer_id, count(DISTINCT order_id) AS total_orders,
         sum(total_amount) AS spend,
         {_mean_half_up('sum(total_amount)', 'count(total_amount)')} AS aov,
         max(order_date) AS last_order_date
  FROM f GROUP BY customer_id),
fav_r2 AS (
  SELECT customer_id, first(restaurant_id ORDER BY n DESC, restaurant_id) AS rid FROM (
    SELECT customer_id, restaurant_id, count(DISTINCT order_id) AS n FROM f
    GROUP BY customer_id, restaurant_id) x GROUP BY customer_id),
fav_i AS (
  SELECT customer_id, first(item_name ORDER BY q DESC, item_name) AS item FROM (
    SELECT f.customer_id, i.item_name, sum(i.quantity) AS q
    FROM f JOIN i USING (order_id) GROUP BY f.customer_id, i.item_name) x
  GROUP BY customer_id),
rv AS (
  SELECT customer_id, count(DISTINCT review_id) AS total_reviews,
         {_mean_half_up('sum(rating)', 'count(rating)')} AS avg_rating
  FROM reviews WHERE rating >= 0 GROUP BY customer_id)
SELECT c.customer_id, c.name AS customer_name, c.email, c.city, c.join_date,
       coalesce(s.total_orders, 0)::BIGINT AS total_orders,
       coalesce(s.spend, 0)::DECIMAL(18,2) AS lifetime_spend,
       coalesce(s.aov, 0)::DECIMAL(10,2) AS avg_order_value,
       s.last_order_date,
       CASE WHEN coalesce(s.spend, 0) >= 5000 THEN 'Platinum'
            WHEN coalesce(s.spend, 0) >= 2000 THEN 'Gold'
            WHEN coalesce(s.spend, 0) >= 500 THEN 'Silver' ELSE 'Bronze' END AS loyalty_tier,
       r.name AS favorite_restaurant,
       fi.item AS favorite_item,
       coalesce(rv.avg_rating, 0)::DECIMAL(10,2) AS avg_rating_given,
       coalesce(rv.total_reviews, 0)::BIGINT AS total_reviews,
       coalesce(s.spend, 0) >= 5000 AS is_vip
FROM customers c
LEFT JOIN stats s USING (customer_id)
LEFT JOIN fav_r2 fr USING (customer_id)
LEFT JOIN restaurants r ON r.restaurant_id = fr.rid
LEFT JOIN fav_i fi USING (customer_id)
LEFT JOIN rv USING (customer_id)
"""

CUSTOMERS_AT_RISK = f"""
SELECT customer_id, customer_name, last_order_date,
       date_diff('day', coalesce(last_order_date, join_date), DATE '2026-07-01')::INTEGER AS days_since
FROM ({CUSTOMER_360})
WHERE date_diff('day', coalesce(last_order_date, join_date), DATE '2026-07-01') >= 90
"""

APPLY_CUSTOMER_CHANGES = """
WITH ch AS (SELECT DISTINCT * FROM customer_cdc WHERE operation <> 3),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
                                 ORDER BY start_lsn DESC, seqval DESC, operation DESC) AS rn
    FROM ch) WHERE rn = 1)
SELECT customer_id, name, email, phone, city, join_date FROM customers
WHERE customer_id NOT IN (SELECT customer_id FROM last)
UNION ALL
SELECT customer_id, name, email, phone, city, join_date FROM last WHERE operation <> 1
"""

REFRESH_LOG = """
SELECT row_number() OVER (ORDER BY "timestamp" DESC, id)::INTEGER AS rank,
       timezone('UTC', "timestamp") AS "timestamp",
       json_extract_string(details, '$.flow_definition.output_dataset') AS output_dataset,
       json_extract_string(details, '$.flow_progress.status') AS status,
       json_extract(details, '$.planning_information')::VARCHAR AS planning_information
FROM flow_events
WHERE json_type(json_extract(details, '$.planning_information')) IS NOT NULL
  AND json_type(json_extract(details, '$.planning_information')) <> 'NULL'
ORDER BY "timestamp" DESC, id LIMIT 10
"""

DIM_RESTAURANTS = """
SELECT restaurant_id, name, city, country, address, opening_date, phone
FROM restaurants WHERE restaurant_id IS NOT NULL
"""

DIM_MENU_ITEMS = """
SELECT restaurant_id, item_id, name, category, price, ingredients, is_vegetarian, spice_level
FROM menu_items WHERE restaurant_id IS NOT NULL AND item_id IS NOT NULL
"""

NEST_ORDER_LINES_COUNTS = f"""
SELECT order_id, count(*)::INTEGER AS item_count, sum(subtotal)::DECIMAL(18,2) AS total_amount
FROM ({FACT_ORDER_ITEMS}) GROUP BY order_id
"""

INVOICE_UPDATE_WHERE = """
SELECT customer_id, invoice_no, gender,
       CASE WHEN age > 60 THEN age + 1 ELSE age END AS age, category,
       CASE WHEN age > 60 THEN 25 ELSE quantity END AS quantity,
       price, payment_method, invoice_date, shopping_mall, note
FROM invoices
"""

INVOICE_DELETE_WHERE = """
SELECT * FROM invoices WHERE NOT coalesce(age < 18 OR quantity = 0, false)
"""

CATEGORY_SALES = """
SELECT category, sum(price * quantity)::DOUBLE AS total FROM invoices
WHERE customer_id = 201 AND invoice_date BETWEEN DATE '2021-01-01' AND DATE '2023-12-31'
GROUP BY category
"""

REPLICATE_ROWS = "SELECT i.* FROM invoices i, range(16)"

ADD_COLUMNS = "SELECT *, NULL::DOUBLE AS discount, NULL::VARCHAR AS loyalty_id FROM invoices"

POSITION_COLUMN = """
SELECT NULL::VARCHAR AS region, customer_id, invoice_no, NULL::VARCHAR AS channel, gender, age,
       category, quantity, price, payment_method, invoice_date, shopping_mall, note
FROM invoices
"""

WHOLE_INVOICES = "SELECT * FROM invoices"


def oracle_queries() -> dict[str, str]:
    """SQL per query name, for the queries whose result SQL states exactly."""
    return {
        "ingest_order_messages": BRONZE_ORDERS,
        "recommend_items": RECOMMEND_ITEMS,
        "monthly_sales_growth": MONTHLY_SALES_GROWTH,
        "link_customer_records": LINK_CUSTOMER_RECORDS,
        "request_reviews": REQUEST_REVIEWS,
        "replay_rejected_orders": REPLAY_REJECTED_ORDERS,
        "check_table_keys": CHECK_TABLE_KEYS,
        "build_fact_orders": FACT_ORDERS,
        "build_fact_order_items": FACT_ORDER_ITEMS,
        "expectation_metrics": EXPECTATION_METRICS,
        "sales_summary": SALES_SUMMARY,
        "sales_kpis": SALES_KPIS,
        "active_customers": ACTIVE_CUSTOMERS,
        "daily_sales": DAILY_SALES,
        "best_selling_items": BEST_SELLING_ITEMS,
        "orders_by_weekday": ORDERS_BY_WEEKDAY,
        "peak_hours": PEAK_HOURS,
        "revenue_by_order_type": REVENUE_BY_ORDER_TYPE,
        "revenue_by_category": REVENUE_BY_CATEGORY,
        "review_volume": REVIEW_VOLUME,
        "average_rating": AVERAGE_RATING,
        "restaurant_city": RESTAURANT_CITY,
        "review_sentiment_counts": REVIEW_SENTIMENT_COUNTS,
        "sentiment_trend": SENTIMENT_TREND,
        "rating_distribution": RATING_DISTRIBUTION,
        "issue_categories": ISSUE_CATEGORIES,
        "recent_reviews": RECENT_REVIEWS,
        "restaurant_reviews": RESTAURANT_REVIEWS,
        "customer_360": CUSTOMER_360,
        "customers_at_risk": CUSTOMERS_AT_RISK,
        "apply_customer_changes": APPLY_CUSTOMER_CHANGES,
        "refresh_log": REFRESH_LOG,
        "build_dim_restaurants": DIM_RESTAURANTS,
        "build_dim_menu_items": DIM_MENU_ITEMS,
        "update_where": INVOICE_UPDATE_WHERE,
        "delete_where": INVOICE_DELETE_WHERE,
        "category_sales": CATEGORY_SALES,
        "replicate_rows": REPLICATE_ROWS,
        "add_columns": ADD_COLUMNS,
        "position_column": POSITION_COLUMN,
        "start_history": WHOLE_INVOICES,
        "optimized_write": WHOLE_INVOICES,
        "zorder": WHOLE_INVOICES,
        "cluster_by": WHOLE_INVOICES,
        "restaurant_daily_sales": RESTAURANT_DAILY_SALES,
        "backfill_order_history": BACKFILL_ORDER_HISTORY,
        "export_orders_csv": HISTORICAL_ORDERS,
        "partitioned_order_write": FACT_ORDERS,
        "nest_order_lines": NEST_ORDER_LINES,
        "message_delivery_quality": MESSAGE_DELIVERY_QUALITY,
        "build_dim_customers": DIM_CUSTOMERS,
        "order_status_timeline": ORDER_STATUS_TIMELINE,
        "menu_price_drift": MENU_PRICE_DRIFT,
        "review_response_lag": REVIEW_RESPONSE_LAG,
        "customer_retention": CUSTOMER_RETENTION,
        "reconcile_order_totals": RECONCILE_ORDER_TOTALS,
        "track_current_orders": CURRENT_ORDERS,
        "customer_history": CUSTOMER_HISTORY,
        "items_bought_together": ITEMS_BOUGHT_TOGETHER,
    }


RESTAURANT_DAILY_SALES = f"""
SELECT restaurant_id, order_date, count(DISTINCT order_id)::BIGINT AS orders,
       sum(total_amount)::DECIMAL(18,2) AS revenue,
       {_mean_half_up('sum(total_amount)', 'count(total_amount)')} AS avg_order_value
FROM ({FACT_ORDERS}) GROUP BY restaurant_id, order_date
"""

MESSAGE_DELIVERY_QUALITY = f"""
WITH m AS (
  SELECT topic, "partition", key, value, "timestamp",
         TRY(decode(value)) AS s FROM order_messages),
p AS (
  SELECT *, CASE WHEN json_valid(s) AND json_type(s::JSON) = 'OBJECT' THEN s::JSON END AS j FROM m),
f AS (
  SELECT topic, "partition", key, value, j IS NULL AS undecodable,
         timezone('UTC', "timestamp") >
           {PARSED_TS.replace('order_timestamp', "(j->>'timestamp')")} + INTERVAL 60 MINUTE AS late
  FROM p),
g AS (
  SELECT topic, "partition", key, value, count(*) AS n, count_if(undecodable) AS bad,
         count_if(late) AS late FROM f GROUP BY ALL)
SELECT topic, "partition", sum(n)::BIGINT AS messages, sum(n - 1)::BIGINT AS redeliveries,
       sum(bad)::BIGINT AS undecodable, sum(late)::BIGINT AS late
FROM g GROUP BY topic, "partition"
"""


BACKFILL_ORDER_HISTORY = f"""
SELECT 'history' AS source, order_id, timezone('UTC', order_timestamp) AS order_timestamp,
       restaurant_id,
       customer_id, order_type,
       items, total_amount, payment_method, order_status
FROM historical_orders
UNION ALL
SELECT 'live', order_id, {PARSED_TS}, restaurant_id, customer_id, order_type, items,
       {_money('total_amount')}, payment_method, order_status
FROM ({BRONZE_ORDERS})
"""

HISTORICAL_ORDERS = """
SELECT order_id, timezone('UTC', order_timestamp) AS order_timestamp, restaurant_id, customer_id,
       order_type, items, total_amount, payment_method, order_status
FROM historical_orders
"""

NEST_ORDER_LINES = f"""
SELECT order_id,
       to_json(list({{'item_id': item_id, 'name': item_name, 'category': category,
                      'quantity': quantity, 'unit_price': unit_price, 'subtotal': subtotal}}
                    ORDER BY item_id, item_name, category, quantity, unit_price, subtotal))
         AS items,
       count(*)::INTEGER AS item_count, sum(subtotal)::DECIMAL(18,2) AS total_amount
FROM ({FACT_ORDER_ITEMS}) GROUP BY order_id
"""

DIM_CUSTOMERS = f"""
SELECT customer_id, name, email, phone, city, join_date::VARCHAR AS join_date
FROM ({APPLY_CUSTOMER_CHANGES})
"""

ORDER_STATUS_TIMELINE = f"""
SELECT order_id, row_number() OVER w AS step, order_status, reported_at,
       (epoch_us(lead(reported_at) OVER w) - epoch_us(reported_at)) / 1e6 AS seconds_in_status
FROM (SELECT DISTINCT order_id, order_status, {PARSED_TS} AS reported_at FROM ({BRONZE_ORDERS}))
WHERE order_id IS NOT NULL AND order_status IS NOT NULL AND reported_at IS NOT NULL
WINDOW w AS (PARTITION BY order_id ORDER BY reported_at, order_status)
"""

MENU_PRICE_DRIFT = f"""
SELECT restaurant_id, item_id, count(*) AS lines, count(*) FILTER (menu_price IS NULL) AS lines_unpriced,
       count(*) FILTER (abs(unit_price - menu_price) > 0.05 * menu_price) AS lines_off,
       min(unit_price - menu_price)::DECIMAL(10,2) AS min_gap,
       max(unit_price - menu_price)::DECIMAL(10,2) AS max_gap
FROM (SELECT l.*, p.price AS menu_price FROM ({FACT_ORDER_ITEMS}) l ASOF LEFT JOIN (
        SELECT restaurant_id, item_id, timezone('UTC', valid_from) AS valid_from, price FROM menu_prices
        UNION ALL SELECT restaurant_id, item_id, TIMESTAMP '0001-01-01', price FROM menu_items) p
      ON l.restaurant_id = p.restaurant_id AND l.item_id = p.item_id AND l.order_timestamp >= p.valid_from)
GROUP BY ALL
"""

REVIEW_RESPONSE_LAG = f"""
SELECT restaurant_id, count(*) FILTER (lag >= 0) AS reviews_after,
       avg(lag) FILTER (lag >= 0) AS avg_days_after, median(lag) FILTER (lag >= 0) AS median_days_after,
       count(*) FILTER (lag < 0) AS reviews_before, avg(-lag) FILTER (lag < 0) AS avg_days_before,
       count(*) FILTER (lag IS NULL) AS reviews_unmatched
FROM (SELECT r.restaurant_id,
             (epoch_us(timezone('UTC', r.review_timestamp)) - epoch_us(placed_at)) / 86400e6 AS lag
      FROM reviews r LEFT JOIN (SELECT order_id, min(order_timestamp) AS placed_at
                                FROM ({BACKFILL_ORDER_HISTORY}) GROUP BY order_id) USING (order_id))
GROUP BY restaurant_id
"""

CUSTOMER_RETENTION = f"""
WITH months AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS m FROM ({FACT_ORDERS})),
     cohorts AS (SELECT customer_id, min(m) AS cohort_month FROM months GROUP BY customer_id),
     sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, m) AS months_since, count(*) AS active_customers,
       any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM months JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since
"""

RECONCILE_ORDER_TOTALS = f"""
SELECT order_id, CASE WHEN line_total IS NULL THEN 'no_lines' WHEN order_total IS NULL THEN 'no_order'
                      ELSE 'amount' END AS problem,
       order_total, line_total,
       (coalesce(order_total, 0) - coalesce(line_total, 0))::DECIMAL(18,2) AS difference
FROM (SELECT order_id, sum(total_amount)::DECIMAL(18,2) AS order_total FROM ({FACT_ORDERS}) GROUP BY order_id)
FULL JOIN (SELECT order_id, sum(subtotal)::DECIMAL(18,2) AS line_total FROM ({FACT_ORDER_ITEMS}) GROUP BY order_id)
USING (order_id)
WHERE order_total IS DISTINCT FROM line_total
"""

# The decoded messages with their place in the topic.
PLACED_ORDERS = (BRONZE_ORDERS.replace("AS order_status\nFROM", "AS order_status, timestamp, topic, partition, \"offset\"\nFROM")
                 .replace("THEN s::JSON END AS j\n", "THEN s::JSON END AS j, timestamp, topic, partition, \"offset\"\n")
                 .replace("AS s FROM order_messages", "AS s, timestamp, topic, partition, \"offset\" FROM order_messages"))

CURRENT_ORDERS = f"""
SELECT source, order_id, order_timestamp, restaurant_id, customer_id, order_type, items, total_amount, payment_method, order_status
FROM (
  SELECT 'history' AS source, order_id, timezone('UTC', order_timestamp) AS order_timestamp, restaurant_id, customer_id, order_type,
         items, total_amount, payment_method, order_status, NULL AS timestamp, NULL AS topic, NULL AS partition, NULL AS "offset"
  FROM historical_orders
  UNION ALL
  SELECT 'live', order_id, {PARSED_TS}, restaurant_id, customer_id, order_type, items, {_money('total_amount')},
         payment_method, order_status, timestamp, topic, partition, "offset"
  FROM ({PLACED_ORDERS}))
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_timestamp DESC NULLS LAST, source DESC, timestamp DESC NULLS LAST,
                           topic DESC, partition DESC, "offset" DESC) = 1
"""

CUSTOMER_HISTORY = """
WITH events AS (
  SELECT customer_id, {'n': name, 'e': email, 'p': phone, 'c': city, 'd': join_date} AS v, ''::BLOB AS lsn, ''::BLOB AS seq, 0 AS operation
  FROM customers
  UNION ALL
  SELECT DISTINCT customer_id, {'n': name, 'e': email, 'p': phone, 'c': city, 'd': join_date}, start_lsn, seqval, operation
  FROM customer_cdc WHERE operation <> 3),
turns AS (
  SELECT *, lead(lsn) OVER w AS closed, count(*) FILTER (WHERE operation <> 1) OVER w AS version
  FROM (SELECT *, lag(operation) OVER w AS was, lag(v) OVER w AS old FROM events
        WINDOW w AS (PARTITION BY customer_id ORDER BY lsn, seq, operation))
  WHERE CASE WHEN operation = 1 THEN was <> 1 ELSE was IS NULL OR was = 1 OR v IS DISTINCT FROM old END
  WINDOW w AS (PARTITION BY customer_id ORDER BY lsn, seq, operation))
SELECT customer_id, version::INT AS version, v.n AS name, v.e AS email, v.p AS phone, v.c AS city, v.d AS join_date,
       CASE WHEN operation > 0 THEN hex(lsn) END AS valid_from, hex(closed) AS valid_to, closed IS NULL AS is_current
FROM turns WHERE operation <> 1
"""

ITEMS_BOUGHT_TOGETHER = f"""
WITH i AS (SELECT DISTINCT restaurant_id, order_id, item_id FROM ({FACT_ORDER_ITEMS})),
one AS (SELECT restaurant_id, item_id, count(*) AS n FROM i GROUP BY ALL),
everything AS (SELECT restaurant_id, count(DISTINCT order_id) AS n FROM i GROUP BY ALL),
two AS (SELECT a.restaurant_id, a.item_id AS item_a, b.item_id AS item_b, count(*) AS baskets
        FROM i a JOIN i b ON a.restaurant_id = b.restaurant_id AND a.order_id = b.order_id AND a.item_id < b.item_id GROUP BY ALL)
SELECT two.restaurant_id, item_a, item_b, baskets, a.n AS baskets_a, b.n AS baskets_b, baskets::DOUBLE * e.n / (a.n::DOUBLE * b.n) AS lift
FROM two JOIN one a ON a.restaurant_id = two.restaurant_id AND a.item_id = item_a
JOIN one b ON b.restaurant_id = two.restaurant_id AND b.item_id = item_b
JOIN everything e ON e.restaurant_id = two.restaurant_id
"""

RECOMMEND_ITEMS = f"""
WITH i AS (SELECT DISTINCT restaurant_id, order_id, item_id FROM ({FACT_ORDER_ITEMS})),
known AS (SELECT DISTINCT customer_id, restaurant_id, item_id FROM ({FACT_ORDERS}) JOIN i USING (order_id, restaurant_id)),
two AS (SELECT a.restaurant_id, a.item_id AS had, b.item_id, count(*) AS n
        FROM i a JOIN i b ON a.restaurant_id = b.restaurant_id AND a.order_id = b.order_id AND a.item_id <> b.item_id GROUP BY ALL)
SELECT customer_id, restaurant_id,
       row_number() OVER (PARTITION BY customer_id, restaurant_id ORDER BY score DESC, item_id) AS rank, item_id, score
FROM (SELECT k.customer_id, k.restaurant_id, two.item_id, sum(n) AS score
      FROM known k JOIN two ON two.restaurant_id = k.restaurant_id AND had = k.item_id GROUP BY ALL)
ANTI JOIN known USING (customer_id, restaurant_id, item_id)
QUALIFY rank <= 5
"""

MONTHLY_SALES_GROWTH = f"""
WITH f AS (SELECT date_trunc('month', order_date)::DATE AS month, restaurant_id, total_amount, nullif(lower(trim(city)), '') AS city
           FROM ({FACT_ORDERS}) LEFT JOIN restaurants USING (restaurant_id)),
g AS (SELECT month, 'chain' AS level, NULL AS city, NULL AS restaurant_id, sum(total_amount) AS revenue FROM f GROUP BY ALL
      UNION ALL SELECT month, 'city', city, NULL, sum(total_amount) FROM f GROUP BY ALL
      UNION ALL SELECT month, 'restaurant', city, restaurant_id, sum(total_amount) FROM f GROUP BY ALL)
SELECT g.month, g.level, g.city, g.restaurant_id, g.revenue::DECIMAL(18,2) AS revenue, y.revenue::DECIMAL(18,2) AS revenue_year_ago,
       g.revenue::DOUBLE / y.revenue::DOUBLE - 1 AS growth
FROM g LEFT JOIN g y ON y.month + INTERVAL 1 YEAR = g.month AND y.level = g.level
  AND y.city IS NOT DISTINCT FROM g.city AND y.restaurant_id IS NOT DISTINCT FROM g.restaurant_id
"""

LINK_CUSTOMER_RECORDS = f"""
WITH RECURSIVE c AS ({DIM_CUSTOMERS}),
k AS (SELECT customer_id AS id, lower(trim(email)) AS key FROM c WHERE trim(email) <> ''
      UNION SELECT customer_id, right(regexp_replace(phone, '[^0-9]', '', 'g'), 9) FROM c
      WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 9),
links AS (SELECT DISTINCT a.id AS one, b.id AS other FROM k a JOIN k b USING (key)),
reached AS (SELECT customer_id, customer_id AS other FROM c
            UNION SELECT r.customer_id, l.other FROM reached r JOIN links l ON l.one = r.other)
SELECT customer_id, min(other) AS person_id, count(*) AS records FROM reached GROUP BY customer_id
"""

REQUEST_REVIEWS = f"""
SELECT order_id, customer_id, email, order_timestamp::DATE + 1 AS send_on,
       'How was your order from ' || trim(r.name) || '? Tell us about ' || CASE len(dishes)
         WHEN 1 THEN dishes[1] WHEN 2 THEN dishes[1] || ' and ' || dishes[2]
         ELSE array_to_string(dishes[:-2], ', ') || ', and ' || dishes[-1] END || '.' AS message
FROM (SELECT *, list_filter(list_transform({ITEM_LIST}, lambda e: e->>'name'), lambda n: n IS NOT NULL) AS dishes
      FROM ({CURRENT_ORDERS})) o
JOIN ({DIM_CUSTOMERS}) c USING (customer_id) JOIN restaurants r USING (restaurant_id)
WHERE order_status IN ('delivered', 'completed') AND order_timestamp IS NOT NULL AND len(dishes) > 0
  AND c.email IS NOT NULL AND r.name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM reviews v WHERE v.order_id = o.order_id)
"""

# Rejected messages with the faults of form mended.
_WITH_SPARE_FIELDS = PLACED_ORDERS.replace("AS order_status, timestamp", f"""AS order_status, {_text('created_at')} AS created_at,
       CASE WHEN json_type(j->'total_amount') = 'VARCHAR' THEN j->>'total_amount' END AS amount_text, timestamp""", 1)
_REPAIRED_ORDERS = rf"""
SELECT * REPLACE (
  lower(trim(payment_method)) AS payment_method, lower(trim(order_status)) AS order_status,
  coalesce(total_amount, CASE WHEN regexp_full_match(amount_text, '[0-9]+(\.[0-9]+)?') THEN amount_text::DOUBLE END) AS total_amount,
  regexp_replace(coalesce(order_timestamp, created_at), '^(\d\d)/(\d\d)/(\d\d\d\d) (\d\d:\d\d)$', '\3-\2-\1T\4:00Z') AS order_timestamp)
FROM ({_WITH_SPARE_FIELDS})
"""


def _placed_facts(orders: str) -> str:
    shaped = SHAPED_ORDERS.replace("SELECT order_id,", "SELECT topic, partition, \"offset\", order_id,", 1)
    return FACT_ORDERS.replace(SHAPED_ORDERS, shaped.replace(BRONZE_ORDERS, orders))


REPLAY_REJECTED_ORDERS = f"""
SELECT * FROM ({_placed_facts(_REPAIRED_ORDERS)})
ANTI JOIN ({_placed_facts(PLACED_ORDERS)}) USING (topic, partition, "offset")
"""

_STAR_TABLES = {"fact_orders": FACT_ORDERS, "fact_order_items": FACT_ORDER_ITEMS, "fact_reviews": FACT_REVIEWS_CORE,
                "dim_customers": DIM_CUSTOMERS, "dim_restaurants": DIM_RESTAURANTS, "dim_menu_items": DIM_MENU_ITEMS}


def _key_check(table: str, key: str, refers_to: str | None = None) -> str:
    filled = " AND ".join(f"{c} IS NOT NULL" for c in key.split(","))
    bad = f"({key}) NOT IN (SELECT ({key}) FROM {refers_to} WHERE {filled})" if refers_to else "n > 1"
    other = f"'{refers_to}'" if refers_to else "NULL"
    return (f"SELECT '{table}' AS table_name, '{key}' AS key_columns, {other} AS refers_to, count(*) AS row_count, "
            f"count(*) FILTER (NOT ({filled})) AS null_rows, count(*) FILTER ({filled} AND {bad}) AS bad_rows "
            f"FROM (SELECT *, count(*) OVER (PARTITION BY {key}) AS n FROM {table})")


CHECK_TABLE_KEYS = "WITH " + ", ".join(f"{name} AS ({sql})" for name, sql in _STAR_TABLES.items()) + " UNION ALL ".join([
    _key_check("fact_orders", "order_id"),
    _key_check("fact_order_items", "order_id,item_id"),
    _key_check("fact_reviews", "review_id"),
    _key_check("dim_customers", "customer_id"),
    _key_check("dim_restaurants", "restaurant_id"),
    _key_check("dim_menu_items", "restaurant_id,item_id"),
    _key_check("fact_orders", "customer_id", "dim_customers"),
    _key_check("fact_reviews", "customer_id", "dim_customers"),
    _key_check("fact_orders", "restaurant_id", "dim_restaurants"),
    _key_check("fact_reviews", "restaurant_id", "dim_restaurants"),
    _key_check("fact_order_items", "order_id", "fact_orders"),
    _key_check("fact_reviews", "order_id", "fact_orders"),
    _key_check("fact_order_items", "restaurant_id,item_id", "dim_menu_items"),
])
