"""SQL that states what the registered jobs return, in the dialect of DuckDB, for use in tests."""

_RAW = "region, country, item_type, sales_channel, order_priority, order_date, order_id, ship_date, units_sold, unit_price, unit_cost"

_ORDER = ", ".join(
    f"{c} ASC NULLS LAST"
    for c in ["order_date", "region", "country", "item_type", "sales_channel", "order_priority", "ship_date", "units_sold", "unit_price", "unit_cost"]
)

_NULL_PART = "'_dbt_utils_surrogate_key_null_'"

LAYERS = f"""
WITH clean AS (
    SELECT {_RAW} FROM (
        SELECT {_RAW}, row_number() OVER (PARTITION BY order_id ORDER BY {_ORDER}) AS rn
        FROM sales_records
    ) WHERE rn = 1
),
n_region AS (SELECT DISTINCT region FROM clean),
n_country AS (SELECT DISTINCT country, region FROM clean),
n_product AS (SELECT DISTINCT item_type, unit_cost, unit_price FROM clean),
n_priority AS (SELECT DISTINCT order_priority FROM clean),
n_orders AS (
    SELECT md5(coalesce(CAST(order_id AS VARCHAR), {_NULL_PART}) || '-' || coalesce(CAST(order_date AS VARCHAR), {_NULL_PART})) AS id,
           order_id AS source_order_id,
           country,
           CASE WHEN sales_channel = 'Online' THEN true WHEN sales_channel = 'Offline' THEN false END AS is_online,
           order_priority,
           item_type AS product_id,
           units_sold,
           order_date,
           ship_date
    FROM clean
),
sales AS (
    SELECT o.source_order_id, o.order_date, c.region, o.country, p.item_type, o.is_online, o.units_sold,
           p.unit_price, p.unit_cost, o.units_sold * p.unit_price AS revenue,
           o.units_sold * (p.unit_price - p.unit_cost) AS profit
    FROM n_orders o
    JOIN n_product p ON o.product_id = p.item_type
    JOIN n_country c ON o.country = c.country
    WHERE c.region IS NOT NULL
)
"""

RAW_SALES_DATA_CLEAN = LAYERS + "SELECT * FROM clean"
DIM_REGION = LAYERS + "SELECT * FROM n_region"
DIM_COUNTRY = LAYERS + "SELECT * FROM n_country"
DIM_PRODUCT = LAYERS + "SELECT * FROM n_product"
DIM_ORDER_PRIORITY = LAYERS + "SELECT * FROM n_priority"
FACT_ORDERS = LAYERS + "SELECT * FROM n_orders"
SCAN_TABLE = f"SELECT {_RAW} FROM sales_records"
APPEND_RAW = f"SELECT {_RAW} FROM sales_records UNION ALL SELECT {_RAW} FROM sales_records"
CHECK_NOT_NULL = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, {_RAW} FROM sales_records WHERE {c} IS NULL"
        for c in ["order_id", "region", "country", "item_type", "units_sold"]
    )
CHECK_EXPRESSION = f"SELECT {_RAW} FROM sales_records WHERE NOT (units_sold > 0)"
CHECK_UNIQUE_COMBINATION = """
SELECT order_id, order_date, CAST(COUNT(*) AS BIGINT) AS row_count
FROM sales_records GROUP BY order_id, order_date HAVING COUNT(*) > 1"""
CHECK_ACCEPTED_VALUES = LAYERS + """
SELECT order_priority, CAST(COUNT(*) AS BIGINT) AS row_count FROM n_orders
WHERE order_priority IS NOT NULL AND order_priority NOT IN ('H', 'M', 'L', 'C')
GROUP BY order_priority"""
RAW_DATA_DEDUPLICATED = LAYERS + """
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS record_count FROM clean GROUP BY order_id HAVING COUNT(*) > 1"""
NO_SHIP_BEFORE_ORDER = LAYERS + "SELECT id, order_date, ship_date FROM n_orders WHERE ship_date < order_date"
ORDERS_PRICE_MARGIN = LAYERS + "SELECT item_type, unit_price, unit_cost FROM n_product WHERE unit_price < unit_cost"
ALL_REGIONS_HAVE_COUNTRIES = LAYERS + """
SELECT r.region FROM n_region r LEFT JOIN n_country c ON r.region = c.region WHERE c.country IS NULL"""
FILTER_DATE_RANGE = LAYERS + "SELECT * FROM sales WHERE order_date BETWEEN DATE '2015-01-01' AND DATE '2015-12-31'"
FILTER_GEOGRAPHY = LAYERS + "SELECT * FROM sales WHERE country IN ('Marvonia', 'Islands, Windward', 'Tōsan')"
FILTER_CATEGORY = LAYERS + "SELECT * FROM sales WHERE item_type IN ('Coffee Beans', 'Frozen Vegetables', 'Pet Food')"
REVENUE_TREND = LAYERS + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS period, SUM(revenue) AS total_revenue
FROM sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1"""
REVENUE_BY_GEOGRAPHY = LAYERS + "SELECT country, SUM(revenue) AS total_revenue FROM sales GROUP BY country"
KPI_SUMMARY = LAYERS + """
SELECT SUM(revenue) AS total_revenue,
       CAST(COUNT(DISTINCT source_order_id) AS BIGINT) AS order_count,
       SUM(revenue) / NULLIF(COUNT(DISTINCT source_order_id), 0) AS avg_order_value
FROM sales"""
FILTERED_KPI_SUMMARY = LAYERS + """
SELECT SUM(revenue) AS total_revenue,
       CAST(COUNT(DISTINCT source_order_id) AS BIGINT) AS order_count,
       SUM(revenue) / NULLIF(COUNT(DISTINCT source_order_id), 0) AS avg_order_value
FROM sales WHERE order_date BETWEEN DATE '2016-01-01' AND DATE '2017-12-31'
  AND country IN ('Marvonia', 'Hanlu', 'Nkoro')"""
FILTERED_REVENUE_TREND = LAYERS + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS period, SUM(revenue) AS total_revenue
FROM sales WHERE order_date BETWEEN DATE '2014-01-01' AND DATE '2016-12-31'
  AND country IN ('Marvonia', 'Hanlu', 'Nkoro') AND item_type IN ('Coffee Beans', 'Pet Food', 'Lighting')
GROUP BY 1 ORDER BY 1"""
REVENUE_TREND_BY_REGION = LAYERS + """
SELECT c.region, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       SUM(o.units_sold * p.unit_price) AS total_revenue,
       SUM(o.units_sold * (p.unit_price - p.unit_cost)) AS total_profit
FROM n_orders o JOIN n_product p ON o.product_id = p.item_type JOIN n_country c ON o.country = c.country
WHERE c.region IS NOT NULL AND o.order_date IS NOT NULL
GROUP BY 1, 2"""
TOP_CUSTOMERS = LAYERS + """
SELECT a.account_id, SUM(s.revenue) AS total_spend
FROM sales s JOIN (SELECT DISTINCT order_id, account_id FROM order_accounts) a ON a.order_id = s.source_order_id
GROUP BY a.account_id ORDER BY total_spend DESC NULLS LAST, a.account_id ASC LIMIT 5"""
ORDERS_INCREMENTAL = LAYERS + """
SELECT * FROM n_orders
WHERE (SELECT MAX(order_date) FROM orders_target) IS NULL
   OR order_date > (SELECT MAX(order_date) FROM orders_target)"""
INCREMENTAL_MISSED_ORDERS = LAYERS + """
SELECT * FROM n_orders o
WHERE NOT EXISTS (SELECT 1 FROM orders_target t WHERE t.source_order_id = o.source_order_id)
  AND (o.order_date IS NULL OR o.order_date <= (SELECT MAX(order_date) FROM orders_target))"""
INCREMENTAL_MODEL_CORRECTNESS = LAYERS + """
SELECT * FROM (
    SELECT (SELECT CAST(COUNT(DISTINCT order_id) AS BIGINT) FROM clean) AS raw_count,
           (SELECT CAST(COUNT(DISTINCT source_order_id) AS BIGINT) FROM orders_target) AS normalized_count
) WHERE raw_count != normalized_count"""
DOUBLE_COUNTED_REVENUE = LAYERS + """
SELECT 'product' AS lookup, item_type AS value, lookup_rows, revenue_once, revenue_reported
FROM (SELECT item_type, count(*) AS lookup_rows FROM n_product GROUP BY item_type HAVING count(*) > 1)
JOIN (SELECT item_type, sum(units_sold * unit_price) AS revenue_once FROM clean GROUP BY item_type) USING (item_type)
JOIN (SELECT item_type, sum(c.units_sold * p.unit_price) AS revenue_reported
      FROM clean c JOIN n_product p USING (item_type) GROUP BY item_type) USING (item_type)
UNION ALL
SELECT 'country', country, count(DISTINCT region), any_value(revenue), any_value(revenue) * count(DISTINCT region)
FROM n_country JOIN (SELECT country, sum(units_sold * unit_price) AS revenue FROM clean GROUP BY country) USING (country)
GROUP BY country HAVING count(DISTINCT region) > 1"""
DASHBOARD_CUBE = LAYERS + """
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                 CASE WHEN grouping(item_type) = 0 THEN 'item_type' END) AS levels,
       month, country, item_type, sum(revenue) AS total_revenue, count(DISTINCT source_order_id) AS order_count,
       sum(revenue) / nullif(count(DISTINCT source_order_id), 0) AS avg_order_value
FROM (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM sales)
GROUP BY CUBE (month, country, item_type)"""
MONTH_CLOSE_RESTATEMENT = LAYERS + f""",
months AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS month FROM sales_records WHERE order_date IS NOT NULL),
known AS (
    SELECT month, {_RAW}, row_number() OVER (PARTITION BY month, order_id ORDER BY {_ORDER}) AS rn
    FROM months JOIN sales_records ON loaded_at < month + INTERVAL 1 MONTH
),
both_sides AS (
    SELECT month, true AS closed, order_id, item_type, units_sold FROM known WHERE rn = 1 AND date_trunc('month', order_date) = month
    UNION ALL
    SELECT CAST(date_trunc('month', order_date) AS DATE), false, order_id, item_type, units_sold FROM clean WHERE order_date IS NOT NULL
)
SELECT month, count(DISTINCT order_id) FILTER (closed) AS closed_orders,
       coalesce(sum(units_sold * unit_price) FILTER (closed), 0) AS closed_revenue,
       count(DISTINCT order_id) FILTER (NOT closed) AS current_orders,
       coalesce(sum(units_sold * unit_price) FILTER (NOT closed), 0) AS current_revenue
FROM both_sides JOIN n_product USING (item_type) GROUP BY month"""
BACK_OUT_LOADS = LAYERS + f""",
after AS (
    SELECT {_RAW} FROM sales_records
    WHERE loaded_at IS NULL OR loaded_at < TIMESTAMP '2016-07-01' OR loaded_at >= TIMESTAMP '2016-08-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {_ORDER}) = 1
)
SELECT 'changed' AS change, * FROM (SELECT * FROM after EXCEPT SELECT * FROM clean)
UNION ALL
SELECT 'removed', * FROM clean WHERE NOT EXISTS (SELECT 1 FROM after WHERE after.order_id IS NOT DISTINCT FROM clean.order_id)"""
CHANNEL_SNAPSHOT_TEST = f"""
WITH sides AS (SELECT 'current' AS side, * FROM sales_records
               UNION ALL SELECT 'snapshot', * FROM sales_records WHERE loaded_at < TIMESTAMP '2018-01-01'),
clean AS (SELECT * FROM sides QUALIFY row_number() OVER (PARTITION BY side, order_id ORDER BY {_ORDER}) = 1),
prices AS (SELECT DISTINCT side, item_type, unit_cost AS cost, unit_price AS price FROM clean),
report AS (
    SELECT side, if(any_value(sales_channel) = 'Online', 'Online', 'Offline') AS sales_channel, count(DISTINCT order_id) AS order_count,
           sum(units_sold) AS total_units, round(sum(units_sold * price), 2) AS total_revenue,
           round(sum(units_sold * (price - cost)), 2) AS total_profit
    FROM clean JOIN prices USING (side, item_type)
    GROUP BY side, CASE WHEN sales_channel IN ('Online', 'Offline') THEN sales_channel END
)
SELECT any_value(side) AS side, sales_channel, order_count, total_units, total_revenue, total_profit
FROM (SELECT DISTINCT * FROM report)
GROUP BY sales_channel, order_count, total_units, total_revenue, total_profit HAVING count(*) = 1"""
CUSTOMER_RETENTION = LAYERS + """,
spent AS (
    SELECT account_id, CAST(date_trunc('month', order_date) AS DATE) AS month, revenue
    FROM sales s JOIN (SELECT DISTINCT order_id, account_id FROM order_accounts) a ON a.order_id = s.source_order_id
    WHERE order_date IS NOT NULL
),
cohorts AS (SELECT account_id, min(month) AS cohort_month FROM spent GROUP BY account_id),
cohort_sizes AS (SELECT cohort_month, count(*) AS cohort_accounts FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, any_value(cohort_accounts) AS cohort_accounts,
       count(DISTINCT account_id) AS active_accounts,
       count(DISTINCT account_id) / any_value(cohort_accounts) AS retention, sum(revenue) AS total_spend
FROM spent JOIN cohorts USING (account_id) JOIN cohort_sizes USING (cohort_month)
GROUP BY cohort_month, month"""
PRODUCT_PRICE_HISTORY = LAYERS + """,
dated AS (
    SELECT item_type, order_date, unit_cost, unit_price, count(*) AS orders
    FROM clean WHERE item_type IS NOT NULL AND order_date IS NOT NULL AND unit_price IS NOT NULL AND unit_cost IS NOT NULL
    GROUP BY ALL
),
daily AS (
    SELECT item_type, order_date, unit_cost, unit_price, orders AS at_price,
           sum(orders) OVER (PARTITION BY item_type, order_date) AS orders
    FROM dated
    QUALIFY row_number() OVER (PARTITION BY item_type, order_date ORDER BY at_price DESC, unit_cost, unit_price) = 1
),
starts AS (
    SELECT item_type, order_date AS valid_from, unit_cost, unit_price
    FROM daily
    QUALIFY (unit_cost, unit_price) IS DISTINCT FROM lag((unit_cost, unit_price)) OVER (PARTITION BY item_type ORDER BY order_date)
),
periods AS (
    SELECT item_type, valid_from, CAST(lead(valid_from) OVER (PARTITION BY item_type ORDER BY valid_from) - INTERVAL 1 DAY AS DATE) AS valid_to,
           unit_cost, unit_price
    FROM starts
)
SELECT p.item_type, valid_from, valid_to, p.unit_cost, p.unit_price, CAST(sum(orders) AS BIGINT) AS orders,
       CAST(sum(orders - at_price) AS BIGINT) AS off_price_orders
FROM periods p JOIN daily d ON d.item_type = p.item_type AND order_date >= valid_from AND order_date <= coalesce(valid_to, order_date)
GROUP BY ALL"""
TRACE_FAILED_ORDERS = f"""
WITH traced AS (
    SELECT * FROM sales_records
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {_ORDER}, loaded_at, source_file) = 1
)
""" + "\nUNION ALL\n".join(
    f"SELECT source_file, loaded_at, order_id, '{test}' AS test, {target} AS target FROM traced WHERE {failure}"
    for test, target, failure in [
        *[("not_null", f"'{c}'", f"{c} IS NULL") for c in _RAW.split(", ") if c != "sales_channel"],
        ("not_null", "'sales_channel'", "sales_channel IS NULL OR sales_channel NOT IN ('Online', 'Offline')"),
        ("accepted_values", "'order_priority'", "order_priority NOT IN ('H', 'M', 'L', 'C')"),
        ("expression", "'units_sold'", "units_sold <= 0"),
        ("expression", "'unit_price'", "unit_price < 0"),
        ("expression", "'unit_cost'", "unit_cost < 0"),
        ("no_ship_before_order", "NULL", "ship_date < order_date"),
        ("orders_price_margin", "NULL", "unit_price < unit_cost"),
    ]
)
