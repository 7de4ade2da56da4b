"""Reference SQL (DuckDB) for the retail reports, over the loaded warehouse tables.

The views are named as the warehouse tables: dim_customers, dim_products, fact_orders,
fact_payments and fact_events. The tests run each statement next to its Spark report.
"""

_COUNTED = "status IS NOT NULL AND status <> 'cancelled'"
_KEY = ("CASE WHEN regexp_full_match(trim(customer_id), '[+-]?[0-9]+(\\.0+)?') "
        "THEN TRY_CAST(regexp_extract(trim(customer_id), '^([+-]?[0-9]+)', 1) AS BIGINT) END")

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
SELECT o.customer_id, c.full_name, CAST(sum(o.amount) AS DECIMAL(20,2)) AS total_amount
FROM fact_orders o JOIN dim_customers c ON c.customer_id = o.customer_id
WHERE {_COUNTED}
GROUP BY o.customer_id, c.full_name
ORDER BY total_amount DESC NULLS FIRST, o.customer_id LIMIT 10
"""

MONTHLY_REVENUE_SQL = f"""
SELECT strftime(order_timestamp, '%Y-%m') AS year_month, count(*) AS order_count,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM fact_orders WHERE order_timestamp IS NOT NULL AND {_COUNTED}
GROUP BY 1 ORDER BY 1
"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = f"""
SELECT strftime(o.order_timestamp, '%Y-%m') AS year_month, p.category, count(*) AS order_count,
       CAST(sum(o.amount) AS DECIMAL(20,2)) AS revenue
FROM fact_orders o JOIN dim_products p ON p.product_id = o.product_id
WHERE o.order_timestamp IS NOT NULL AND {_COUNTED}
GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_ORDERS_SQL = f"""
SELECT o.product_id, p.product_name, p.category, p.price, count(*) AS order_count,
       CAST(sum(o.quantity) AS BIGINT) AS total_quantity_sold,
       CAST(sum(o.amount) AS DECIMAL(20,2)) AS total_revenue
FROM fact_orders o JOIN dim_products p ON p.product_id = o.product_id
WHERE {_COUNTED}
GROUP BY o.product_id, p.product_name, p.category, p.price
ORDER BY order_count DESC, o.product_id LIMIT 10
"""

LATEST_EVENT_PER_CUSTOMER_SQL = f"""
WITH e AS (SELECT {_KEY} AS k, * FROM fact_events),
agg AS (SELECT k, count(*) AS event_count, max(event_timestamp) AS last_activity_date
        FROM e WHERE k IS NOT NULL GROUP BY k)
SELECT a.k AS customer_id, a.event_count, a.last_activity_date,
       (SELECT e.event_type FROM e WHERE e.k = a.k AND e.event_timestamp = a.last_activity_date
        ORDER BY e.event_id DESC, e.event_type DESC LIMIT 1) AS last_event_type
FROM agg a
"""

TOP_BUYERS_LAST_ACTIVITY_SQL = f"""
WITH top AS (
  SELECT o.customer_id, c.full_name, count(*) AS purchase_count
  FROM fact_orders o JOIN dim_customers c ON c.customer_id = o.customer_id
  WHERE {_COUNTED} GROUP BY o.customer_id, c.full_name
  ORDER BY purchase_count DESC, o.customer_id LIMIT 5)
SELECT t.customer_id, t.full_name, t.purchase_count, l.last_activity_date, l.last_event_type
FROM top t LEFT JOIN ({LATEST_EVENT_PER_CUSTOMER_SQL}) l ON l.customer_id = t.customer_id
ORDER BY t.purchase_count DESC, t.customer_id
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT c.* FROM dim_customers c
WHERE NOT EXISTS (SELECT 1 FROM fact_orders o WHERE o.customer_id = c.customer_id)
ORDER BY created_at DESC NULLS FIRST, customer_id
"""

PAYMENT_ORDER_RECONCILIATION_SQL = """
SELECT o.order_id, o.status, o.amount AS order_amount, coalesce(p.n, 0) AS payment_count,
       p.paid AS paid_amount, p.paid = o.amount AS settled
FROM fact_orders o
LEFT JOIN (SELECT order_id, count(*) AS n, CAST(sum(amount) AS DECIMAL(20,2)) AS paid
           FROM fact_payments GROUP BY order_id) p ON p.order_id = o.order_id
"""

ORDER_STATUS_BY_MONTH_SQL = """
SELECT strftime(order_timestamp, '%Y-%m') AS year_month, status, count(*) AS order_count,
       CAST(sum(amount) AS DECIMAL(20,2)) AS amount_total
FROM fact_orders GROUP BY 1, 2
"""

CUSTOMER_ACTIVITY_SUMMARY_SQL = f"""
SELECT c.customer_id, c.full_name, coalesce(o.n, 0) AS order_count, o.total AS total_amount,
       coalesce(e.n, 0) AS event_count, e.last AS last_activity_date
FROM dim_customers c
LEFT JOIN (SELECT customer_id, count(*) AS n, CAST(sum(amount) AS DECIMAL(20,2)) AS total
           FROM fact_orders WHERE {_COUNTED} GROUP BY customer_id) o
  ON o.customer_id = c.customer_id
LEFT JOIN (SELECT {_KEY} AS k, count(*) AS n, max(event_timestamp) AS last
           FROM fact_events GROUP BY 1) e ON e.k = c.customer_id
"""

EVENT_TYPE_COUNTS_BY_MONTH_SQL = """
SELECT strftime(event_timestamp, '%Y-%m') AS year_month, event_type, count(*) AS event_count
FROM fact_events GROUP BY 1, 2
"""

PAYMENT_METHOD_MIX_SQL = """
SELECT payment_method, count(*) AS payment_count, CAST(sum(amount) AS DECIMAL(20,2)) AS amount_total
FROM fact_payments GROUP BY 1
"""

PAYMENT_SETTLEMENT_BY_MONTH_SQL = f"""
SELECT strftime(o.order_timestamp, '%Y-%m') AS year_month, count(*) AS order_count,
       CAST(sum(CASE WHEN p.paid = o.amount THEN 1 ELSE 0 END) AS BIGINT) AS settled_count,
       sum(CASE WHEN p.paid = o.amount THEN 1 ELSE 0 END) / count(*) AS settled_share
FROM fact_orders o
LEFT JOIN (SELECT order_id, sum(amount) AS paid FROM fact_payments GROUP BY order_id) p
  ON p.order_id = o.order_id
WHERE o.order_timestamp IS NOT NULL AND {_COUNTED}
GROUP BY 1 ORDER BY 1
"""

PURCHASE_FUNNEL_BY_MONTH_SQL = """
WITH e AS (
  SELECT CAST(regexp_extract(trim(customer_id), '^[0-9]+') AS BIGINT) AS customer, event_type, event_timestamp AS t
  FROM fact_events WHERE event_timestamp IS NOT NULL
),
v AS (SELECT customer, min(t) AS viewed FROM e WHERE event_type = 'view' GROUP BY customer),
c AS (SELECT v.customer, viewed, min(t) AS carted FROM v LEFT JOIN e
      ON e.customer = v.customer AND event_type = 'add_to_cart' AND t >= viewed GROUP BY v.customer, viewed)
SELECT strftime(viewed, '%Y-%m') AS year_month, count(*) AS viewers, count(carted) AS carted,
       count(*) FILTER (EXISTS (SELECT 1 FROM e WHERE e.customer = c.customer AND event_type = 'purchase'
                                AND t >= carted)) AS buyers
FROM c GROUP BY 1
"""

CUSTOMER_FIRST_ORDER_COHORTS_SQL = """
WITH o AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_timestamp) AS m FROM fact_orders
  WHERE order_timestamp IS NOT NULL AND status <> 'cancelled'
),
f AS (SELECT customer_id, min(m) AS first FROM o GROUP BY customer_id),
s AS (SELECT first, count(*) AS customers FROM f GROUP BY first)
SELECT strftime(first, '%Y-%m') AS cohort_month, strftime(m, '%Y-%m') AS order_month,
       date_diff('month', first, m) AS months_later, any_value(customers) AS cohort_customers,
       count(*) AS active_customers, count(*) / any_value(customers) AS repeat_rate
FROM o JOIN f USING (customer_id) JOIN s USING (first) GROUP BY first, m
"""
