"""Reference SQL (DuckDB dialect) stating what several jobs return, over views named after the raw tables.

Tests run these statements with DuckDB over the same Parquet tables and
compare the results with the Spark jobs. Each statement is an independent,
plain restatement of a job's definition.
"""

# Shared CTEs: strict parsing rules and the curated order-line fact.
CLEAN_CTES = r"""
clean_orders AS (
  SELECT order_id, customer_id,
         regexp_replace(order_status, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchased,
         CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS delivered_at,
         CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS estimated_at
  FROM (SELECT DISTINCT * FROM order_headers)
),
orders_c AS (
  SELECT *, strftime(purchased, '%Y-%m') AS purchase_month,
         date_diff('day', CAST(purchased AS DATE), CAST(delivered_at AS DATE)) AS delivery_days,
         CASE WHEN delivered_at > estimated_at THEN 1 ELSE 0 END AS is_late
  FROM clean_orders WHERE purchased IS NOT NULL
),
items_c AS (
  SELECT order_id, order_item_id, product_id, price, freight_value, price + freight_value AS line_revenue FROM (
    SELECT order_id, order_item_id, product_id,
           CASE WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]{1,2})?') THEN CAST(price AS DECIMAL(12,2)) END AS price,
           CASE WHEN regexp_full_match(freight_value, '-?[0-9]+(\.[0-9]{1,2})?') THEN CAST(freight_value AS DECIMAL(12,2)) END AS freight_value
    FROM (SELECT DISTINCT * FROM order_items)) WHERE price > 0
),
translation_c AS (
  SELECT pt, min(en) AS en FROM (
    SELECT nullif(regexp_replace(product_category_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS pt,
           nullif(regexp_replace(product_category_name_english, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS en
    FROM category_translation) WHERE pt IS NOT NULL GROUP BY pt
),
products_c AS (
  SELECT p.product_id, coalesce(t.en, p.pt, 'unknown') AS category FROM (
    SELECT DISTINCT product_id, nullif(regexp_replace(product_category_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS pt
    FROM products) p LEFT JOIN translation_c t ON p.pt = t.pt
),
reviews_c AS (
  SELECT order_id, round(avg(score), 2) AS avg_review_score FROM (
    SELECT DISTINCT order_id, review_id,
           CASE WHEN regexp_full_match(review_score, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(trim(review_score) AS INTEGER) BETWEEN 1 AND 5
                THEN TRY_CAST(trim(review_score) AS INTEGER) END AS score
    FROM order_reviews) GROUP BY order_id
),
payments_c AS (
  SELECT order_id, sum(value) AS order_value, arg_min_null(ptype, seq) FILTER (WHERE seq IS NOT NULL) AS payment_type FROM (
    SELECT DISTINCT order_id, payment_sequential,
           CASE WHEN regexp_full_match(payment_sequential, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(payment_sequential) AS INTEGER) END AS seq,
           nullif(regexp_replace(payment_type, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS ptype,
           CASE WHEN regexp_full_match(payment_value, '-?[0-9]+(\.[0-9]{1,2})?') THEN CAST(payment_value AS DECIMAL(12,2)) END AS value
    FROM order_payments) GROUP BY order_id
),
customers_c AS (SELECT DISTINCT customer_id, customer_unique_id, customer_state FROM customers),
fact AS (
  SELECT i.order_id, c.customer_unique_id, c.customer_state, i.product_id,
         coalesce(p.category, 'unknown') AS category, p.product_id IS NOT NULL AS has_product,
         i.price, i.line_revenue, pay.order_value, pay.payment_type, r.avg_review_score,
         o.order_status, o.purchase_month, o.delivery_days, o.is_late
  FROM items_c i JOIN orders_c o ON i.order_id = o.order_id
  LEFT JOIN customers_c c ON o.customer_id = c.customer_id
  LEFT JOIN products_c p ON i.product_id = p.product_id
  LEFT JOIN reviews_c r ON i.order_id = r.order_id
  LEFT JOIN payments_c pay ON i.order_id = pay.order_id
)
"""

MONTHLY_GMV_SQL = "WITH " + CLEAN_CTES + """
SELECT purchase_month, count(DISTINCT order_id) AS orders, round(sum(line_revenue), 2) AS gmv,
       count(*) AS items, round(avg(order_value), 2) AS avg_paid_per_line
FROM fact WHERE order_status = 'delivered' GROUP BY purchase_month
"""

CATEGORY_STATS_SQL = "WITH " + CLEAN_CTES + """
SELECT category, count(*) AS items_sold, round(sum(line_revenue), 2) AS revenue, round(avg(avg_review_score), 2) AS avg_review
FROM fact WHERE order_status = 'delivered' GROUP BY category
"""

STATE_REVENUE_SQL = "WITH " + CLEAN_CTES + """
SELECT customer_state, count(DISTINCT order_id) AS orders, round(sum(line_revenue), 2) AS revenue,
       round(sum(line_revenue) / count(DISTINCT order_id), 2) AS avg_order_value,
       round(avg(line_revenue), 2) AS avg_line_revenue
FROM fact WHERE order_status = 'delivered' GROUP BY customer_state
"""

TOP_PRODUCTS_SQL = "WITH " + CLEAN_CTES + """
SELECT product_id, category, count(*) AS items_sold, round(sum(line_revenue), 2) AS revenue
FROM fact WHERE order_status = 'delivered' GROUP BY product_id, category
ORDER BY sum(line_revenue) DESC, product_id LIMIT 100
"""

REVIEW_BY_LATENESS_SQL = "WITH " + CLEAN_CTES + """
SELECT CASE WHEN is_late = 1 THEN 'late' ELSE 'on_time' END AS delivery, count(*) AS items,
       round(avg(avg_review_score), 2) AS avg_review_score
FROM fact WHERE avg_review_score IS NOT NULL AND delivery_days IS NOT NULL GROUP BY 1
"""

REVENUE_BY_PAYMENT_TYPE_SQL = "WITH " + CLEAN_CTES + """
SELECT payment_type, count(DISTINCT order_id) AS orders, round(sum(line_revenue), 2) AS revenue,
       round(avg(order_value), 2) AS avg_paid_per_line
FROM fact GROUP BY payment_type
"""

ORDERS_BY_MONTH_SQL = "WITH " + CLEAN_CTES + """
SELECT purchase_month, count(*) AS orders FROM orders_c WHERE order_status = 'delivered' GROUP BY purchase_month
"""

REVENUE_BY_PRODUCT_SQL = "WITH " + CLEAN_CTES + """
SELECT product_id, round(sum(line_revenue), 2) AS revenue, count(*) AS lines FROM items_c GROUP BY product_id
"""

REPEAT_CUSTOMERS_SQL = "WITH " + CLEAN_CTES + """
, per AS (
  SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n
  FROM orders_c o JOIN customers_c c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered' GROUP BY 1
)
SELECT count(*) AS total_customers, count(*) FILTER (WHERE n > 1) AS repeat_customers,
       coalesce(round(100.0 * count(*) FILTER (WHERE n > 1) / nullif(count(*), 0), 2), 0) AS repeat_rate_pct
FROM per
"""

REVIEW_DISTRIBUTION_SQL = """
WITH r AS (
  SELECT DISTINCT order_id, review_id,
         CASE WHEN regexp_full_match(review_score, '\\s*[+-]?[0-9]+\\s*') AND TRY_CAST(trim(review_score) AS INTEGER) BETWEEN 1 AND 5
              THEN TRY_CAST(trim(review_score) AS INTEGER) END AS score
  FROM order_reviews
)
SELECT score AS review_score, count(*) AS reviews, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct
FROM r WHERE score IS NOT NULL GROUP BY score
"""

PAYMENT_DISTRIBUTION_SQL = """
WITH p AS (
  SELECT DISTINCT order_id, payment_sequential,
         nullif(regexp_replace(payment_type, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), '') AS payment_type,
         CASE WHEN regexp_full_match(payment_value, '-?[0-9]+(\\.[0-9]{1,2})?') THEN CAST(payment_value AS DECIMAL(12,2)) END AS value,
         CASE WHEN regexp_full_match(payment_installments, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim(payment_installments) AS INTEGER) END AS inst
  FROM order_payments
)
SELECT payment_type, count(*) AS transactions, round(sum(value), 2) AS total_value, round(avg(value), 2) AS avg_value,
       round(avg(inst), 2) AS avg_installments
FROM p GROUP BY payment_type
"""

ALL: dict[str, str] = {
    "monthly_gmv": MONTHLY_GMV_SQL,
    "category_stats": CATEGORY_STATS_SQL,
    "state_revenue": STATE_REVENUE_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "review_by_lateness": REVIEW_BY_LATENESS_SQL,
    "revenue_by_payment_type": REVENUE_BY_PAYMENT_TYPE_SQL,
    "orders_by_month": ORDERS_BY_MONTH_SQL,
    "revenue_by_product": REVENUE_BY_PRODUCT_SQL,
    "repeat_customers": REPEAT_CUSTOMERS_SQL,
    "review_distribution": REVIEW_DISTRIBUTION_SQL,
    "payment_distribution": PAYMENT_DISTRIBUTION_SQL,
}
