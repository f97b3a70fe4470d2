"""Commerce jobs: staging, the order-summary and customer marts, and their reports.

Each job takes ``(spark, root)``, reads the raw tables under ``root`` and returns a
DataFrame. Jobs that publish a mart write it as a warehouse table (fully replacing
the previous one) and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import commerce, reports
from millrace.plans.marts import shared_mart
from millrace.session import write_table
from millrace.sources.tables import materialize, read_raw


def staged_orders(spark: SparkSession, root: str) -> DataFrame:
    return commerce.stage_orders(read_raw(spark, root, "raw_orders"))


def staged_customers(spark: SparkSession, root: str) -> DataFrame:
    return commerce.stage_customers(read_raw(spark, root, "raw_customers"))


def staged_products(spark: SparkSession, root: str) -> DataFrame:
    return commerce.stage_products(read_raw(spark, root, "raw_products"))


def customer_mart(spark: SparkSession, root: str) -> DataFrame:
    """The customer mart the reports read: built once per version of the raw tables."""
    def build():
        summary = commerce.orders_summary(staged_orders(spark, root))
        return commerce.customer_orders(staged_customers(spark, root), summary)
    return shared_mart(spark, root, "customer_orders", ("raw_orders", "raw_customers"), build)


# -- staging -----------------------------------------------------------------

def stage_orders(spark: SparkSession, root: str) -> DataFrame:
    return staged_orders(spark, root)


def stage_customers(spark: SparkSession, root: str) -> DataFrame:
    return staged_customers(spark, root)


def stage_products(spark: SparkSession, root: str) -> DataFrame:
    return staged_products(spark, root)


# -- marts -------------------------------------------------------------------

def build_orders_summary(spark: SparkSession, root: str) -> DataFrame:
    return write_table(commerce.orders_summary(staged_orders(spark, root)), "orders_summary")


def build_customer_orders(spark: SparkSession, root: str) -> DataFrame:
    """Stage orders and customers, write the summary table, then write the customer mart."""
    summary = write_table(commerce.orders_summary(staged_orders(spark, root)), "orders_summary")
    mart = commerce.customer_orders(staged_customers(spark, root), summary)
    return write_table(mart, "customer_orders")


def orphan_orders(spark: SparkSession, root: str) -> DataFrame:
    return commerce.orphan_orders(read_raw(spark, root, "raw_orders"),
                                  read_raw(spark, root, "raw_customers"))


def quarantine_invalid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Write rule-breaking order lines to the quarantine table; the rest go on to staging.

    The remaining lines are staged and registered as the ``stg_orders`` view (staging
    models are views, computed when read); the returned table is the quarantine.
    """
    bad, good = commerce.split_invalid_orders(read_raw(spark, root, "raw_orders"))
    materialize(commerce.stage_orders(good), "stg_orders", kind="view")
    return write_table(bad, "quarantine_orders")


def staged_valid_orders(spark: SparkSession, root: str) -> DataFrame:
    _, good = commerce.split_invalid_orders(read_raw(spark, root, "raw_orders"))
    return commerce.stage_orders(good)


# -- reports over the customer mart ------------------------------------------

def overview_kpis(spark, root):
    return reports.overview_kpis(customer_mart(spark, root))


def segment_counts(spark, root):
    return reports.segment_counts(customer_mart(spark, root))


def sales_kpis(spark, root):
    return reports.sales_kpis(customer_mart(spark, root))


def status_breakdown(spark, root):
    return reports.status_breakdown(reports.sales_kpis(customer_mart(spark, root)))


def segment_stats(spark, root):
    return reports.segment_stats(customer_mart(spark, root))


def geo_distribution(spark, root):
    return reports.geo_distribution(customer_mart(spark, root))


def segment_kpis(spark, root, segment: str = "All"):
    return reports.segment_kpis(customer_mart(spark, root), segment)


def vip_kpis(spark, root):
    """The figures of all customers next to those of the VIPs."""
    return segment_kpis(spark, root, "All").unionByName(segment_kpis(spark, root, "VIP"))


def distinct_segments(spark, root):
    return reports.distinct_segments(customer_mart(spark, root))


def revenue_contribution(spark, root):
    return reports.revenue_contribution(customer_mart(spark, root))


def avg_order_value(spark, root):
    return reports.avg_order_value(customer_mart(spark, root))


def top_customers(spark, root, k: int = 10):
    return reports.top_customers(customer_mart(spark, root), k)


def revenue_ranking(spark, root):
    return reports.revenue_ranking(customer_mart(spark, root))


def orders_ranking(spark, root):
    return reports.orders_ranking(customer_mart(spark, root))


def customer_details(spark, root, segment: str = "All"):
    return reports.customer_details(customer_mart(spark, root), segment)


def customer_value(spark, root):
    return reports.customer_value(customer_mart(spark, root))


def filter_segment(spark, root, segment: str = "All"):
    """Customer mart rows of one segment; 'All' keeps every row."""
    return reports.filter_segment(customer_mart(spark, root), segment)


def regular_customers(spark, root):
    return filter_segment(spark, root, "Regular")


def customers_by_revenue(spark, root):
    return reports.customers_by_revenue(customer_mart(spark, root))


# -- reports over staged order lines -----------------------------------------

def revenue_over_time(spark, root, start=None, end=None):
    return reports.revenue_over_time(staged_orders(spark, root), start, end)


def approx_monthly_customers(spark, root):
    return reports.approx_monthly_customers(staged_orders(spark, root))


def product_performance(spark, root):
    return reports.product_performance(staged_orders(spark, root), staged_products(spark, root))


def lifetime_value_trend(spark, root):
    return reports.lifetime_value_trend(staged_orders(spark, root))


def revenue_by_product_month(spark, root):
    return reports.revenue_by_product_month(staged_orders(spark, root), staged_products(spark, root))


def customer_cohort_retention(spark, root):
    return reports.cohort_retention(staged_orders(spark, root))


def explore_product_sales(spark, root, start=None, end=None, segment: str | None = None,
                          products: DataFrame | None = None, k: int = 10):
    """Top products under the sales page's filters; ``products`` is a table of ``product_name``."""
    return reports.explore_product_sales(
        staged_orders(spark, root), customer_mart(spark, root), staged_products(spark, root), start, end, segment, products, k)


def category_sales_to_vips(spark, root, category: str = "Lamps", start: str = "2024-01-01", end: str = "2024-06-30"):
    """Which products of a category VIP customers bought most in a period."""
    names = staged_products(spark, root).where(F.col("category") == category).select("product_name")
    return explore_product_sales(spark, root, start, end, "VIP", names)


def build_sales_cube(spark, root):
    """Write the sales cube that the dashboard's charts filter each other by, replacing the previous one."""
    cube = reports.sales_cube(staged_orders(spark, root), customer_mart(spark, root), staged_products(spark, root))
    return write_table(cube, "sales_cube")


def products_bought_together(spark, root):
    return reports.products_bought_together(staged_orders(spark, root))


# -- reference SQL (DuckDB) ----------------------------------------------------
# Independent statements of what the jobs return, over the raw tables registered as
# views under their own names. The tests run them and compare with the jobs.

# Exact money sum in integer micro-units, as the jobs compute it.
MONEY_SUM_SQL = "(sum(round({x} * 1000000)::BIGINT)::DOUBLE / 1000000)"

ISO_DATE_SQL = ("CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                "THEN try_strptime({col}, '%Y-%m-%d')::DATE END")

STAGED_ORDERS_CTE = f"""
stg_orders AS (
    SELECT order_id, customer_id, {ISO_DATE_SQL.format(col='order_date')} AS order_date,
           product_name, quantity, unit_price, quantity * unit_price AS line_total, status
    FROM raw_orders)"""

CUSTOMER_MART_CTES = STAGED_ORDERS_CTE + f""",
orders_summary AS (
    SELECT customer_id,
           count(DISTINCT order_id) AS total_orders,
           count(*) FILTER (WHERE status = 'completed') AS completed_orders,
           count(*) FILTER (WHERE status = 'pending') AS pending_orders,
           count(*) FILTER (WHERE status = 'cancelled') AS cancelled_orders,
           {MONEY_SUM_SQL.format(x="CASE WHEN status = 'completed' THEN line_total ELSE 0 END")} AS total_revenue,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM stg_orders GROUP BY customer_id),
stg_customers AS (
    SELECT customer_id, customer_name, lower(email) AS email, city, country,
           {ISO_DATE_SQL.format(col='created_at')} AS created_at
    FROM raw_customers),
customer_orders AS (
    SELECT c.customer_id, c.customer_name, c.email, c.city, c.country, c.created_at AS customer_since,
           coalesce(s.total_orders, 0) AS total_orders, coalesce(s.completed_orders, 0) AS completed_orders,
           coalesce(s.pending_orders, 0) AS pending_orders, coalesce(s.cancelled_orders, 0) AS cancelled_orders,
           coalesce(s.total_revenue, 0.0) AS total_revenue, s.first_order_date, s.last_order_date,
           CASE WHEN s.total_orders IS NULL THEN 'No Orders' WHEN s.total_orders = 1 THEN 'New'
                WHEN s.total_orders BETWEEN 2 AND 5 THEN 'Regular' ELSE 'VIP' END AS customer_segment
    FROM stg_customers c LEFT JOIN orders_summary s ON c.customer_id = s.customer_id)"""

MART_COLUMNS_SQL = ("customer_id, customer_name, email, city, country, customer_since, total_orders, "
                    "completed_orders, pending_orders, cancelled_orders, total_revenue, first_order_date, "
                    "last_order_date, customer_segment")

ORPHAN_ORDERS_SQL = f"""
SELECT customer_id, count(*) AS order_lines, count(DISTINCT order_id) AS orders,
       coalesce({MONEY_SUM_SQL.format(x="CASE WHEN status = 'completed' THEN quantity * unit_price END")}, 0.0) AS completed_revenue
FROM raw_orders
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id"""

QUARANTINE_INVALID_ORDERS_SQL = f"""
SELECT * FROM (
    SELECT order_id, customer_id, order_date, product_name, quantity, unit_price, status,
           CASE WHEN order_id IS NULL THEN 'order_id_null'
                WHEN customer_id IS NULL THEN 'customer_id_null'
                WHEN {ISO_DATE_SQL.format(col='order_date')} IS NULL THEN 'order_date_invalid'
                WHEN status IS NOT NULL AND status NOT IN ('completed', 'pending', 'cancelled')
                    THEN 'status_not_accepted' END AS reason
    FROM raw_orders) WHERE reason IS NOT NULL"""

OVERVIEW_KPIS_SQL = f"""WITH {CUSTOMER_MART_CTES}
SELECT count(*) AS total_customers, count(*) FILTER (WHERE total_orders > 0) AS active_customers,
       coalesce({MONEY_SUM_SQL.format(x='total_revenue')}, 0.0) AS total_revenue,
       coalesce(sum(total_orders), 0)::BIGINT AS total_orders
FROM customer_orders"""

SEGMENT_COUNTS_SQL = f"""WITH {CUSTOMER_MART_CTES}
SELECT customer_segment, count(*) AS count FROM customer_orders
GROUP BY customer_segment ORDER BY count DESC, customer_segment"""

SALES_KPIS_SQL = f"""WITH {CUSTOMER_MART_CTES}, t AS (
    SELECT coalesce(sum(total_orders), 0)::BIGINT AS total_orders,
           coalesce({MONEY_SUM_SQL.format(x='total_revenue')}, 0.0) AS total_revenue,
           coalesce(sum(completed_orders), 0)::BIGINT AS completed,
           coalesce(sum(pending_orders), 0)::BIGINT AS pending,
           coalesce(sum(cancelled_orders), 0)::BIGINT AS cancelled,
           coalesce({MONEY_SUM_SQL.format(x='total_revenue')} / count(total_revenue), 0.0) AS avg_customer_value
    FROM customer_orders)
SELECT *, CASE WHEN total_orders = 0 THEN 0.0
               ELSE round(completed::DOUBLE / total_orders * 100) END AS completion_rate FROM t"""

STATUS_BREAKDOWN_SQL = f"""WITH {CUSTOMER_MART_CTES}, t AS (
    SELECT coalesce(sum(completed_orders), 0)::BIGINT AS c, coalesce(sum(pending_orders), 0)::BIGINT AS p,
           coalesce(sum(cancelled_orders), 0)::BIGINT AS x FROM customer_orders),
s AS (
    SELECT 1 AS o, 'Completed' AS status, c AS count FROM t UNION ALL
    SELECT 2, 'Pending', p FROM t UNION ALL
    SELECT 3, 'Cancelled', x FROM t),
k AS (SELECT * FROM s WHERE count > 0)
SELECT status, count, row_number() OVER (ORDER BY o) AS position,
       (coalesce(sum(count) OVER (ORDER BY o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::BIGINT
           AS stack_start,
       (sum(count) OVER (ORDER BY o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS stack_end
FROM k ORDER BY o"""

SEGMENT_STATS_SQL = f"""WITH {CUSTOMER_MART_CTES}
SELECT customer_segment, count(*) AS customer_count, {MONEY_SUM_SQL.format(x='total_revenue')} AS segment_revenue,
       avg(total_orders) AS avg_orders
FROM customer_orders GROUP BY customer_segment ORDER BY segment_revenue DESC, customer_segment"""

GEO_DISTRIBUTION_SQL = f"""WITH {CUSTOMER_MART_CTES}
SELECT city, country, count(*) AS customers, {MONEY_SUM_SQL.format(x='total_revenue')} AS revenue
FROM customer_orders GROUP BY city, country ORDER BY revenue DESC"""

def _segment_kpis_sql(segment: str, where: str = "true") -> str:
    return f"""SELECT '{segment}' AS segment, count(*) AS customers,
       coalesce({MONEY_SUM_SQL.format(x='total_revenue')}, 0.0) AS revenue,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE round(sum(total_orders)::DOUBLE / count(*) * 10) / 10 END AS orders_per_customer
FROM customer_orders WHERE {where}"""


SEGMENT_KPIS_SQL = f"WITH {CUSTOMER_MART_CTES}\n{_segment_kpis_sql('All')}"
VIP_KPIS_SQL = f"{SEGMENT_KPIS_SQL}\nUNION ALL\n" + _segment_kpis_sql("VIP", "customer_segment = 'VIP'")

DISTINCT_SEGMENTS_SQL = f"""WITH {CUSTOMER_MART_CTES}
SELECT customer_segment, row_number() OVER (ORDER BY max(total_revenue) DESC, customer_segment) AS rank
FROM customer_orders GROUP BY customer_segment"""

REVENUE_CONTRIBUTION_SQL = f"""WITH {CUSTOMER_MART_CTES}, p AS (SELECT * FROM customer_orders WHERE total_revenue > 0)
SELECT customer_id, customer_name, total_revenue,
       round(total_revenue / (SELECT {MONEY_SUM_SQL.format(x='total_revenue')} FROM p) * 100 * 10) / 10 AS revenue_pct
FROM p"""

AVG_ORDER_VALUE_SQL = f"""WITH {CUSTOMER_MART_CTES}, t AS (
    SELECT coalesce({MONEY_SUM_SQL.format(x='total_revenue')}, 0.0) AS revenue,
           coalesce(sum(completed_orders), 0)::BIGINT AS completed_orders
    FROM customer_orders)
SELECT revenue, completed_orders, CASE WHEN completed_orders = 0 THEN NULL ELSE revenue / completed_orders END
    AS avg_order_value FROM t"""

TOP_CUSTOMERS_SQL = f"""WITH {CUSTOMER_MART_CTES}
SELECT row_number() OVER (ORDER BY total_revenue DESC, customer_id, customer_name) AS rank,
       customer_id, customer_name, total_revenue
FROM customer_orders WHERE total_revenue > 0
ORDER BY rank LIMIT 10"""

REVENUE_RANKING_SQL = f"""WITH {CUSTOMER_MART_CTES}, r AS (
    SELECT row_number() OVER (ORDER BY total_revenue DESC, customer_id, customer_name) AS rank,
           customer_id, customer_name, total_revenue, total_orders, customer_segment
    FROM customer_orders WHERE total_revenue > 0)
SELECT *, rank <= 5 AS labelled FROM r ORDER BY rank"""

ORDERS_RANKING_SQL = f"""WITH {CUSTOMER_MART_CTES}
SELECT row_number() OVER (ORDER BY total_orders DESC, total_revenue DESC, customer_id, customer_name) AS rank,
       customer_id, customer_name, total_orders, total_revenue, customer_segment
FROM customer_orders WHERE total_revenue > 0 ORDER BY rank"""

CUSTOMER_DETAILS_SQL = f"""WITH {CUSTOMER_MART_CTES}
SELECT row_number() OVER (ORDER BY total_revenue DESC, customer_id, customer_name, email NULLS LAST,
                          city NULLS LAST) AS rank,
       customer_id, customer_name, email, city, customer_segment, total_orders, total_revenue,
       completed_orders, pending_orders
FROM customer_orders ORDER BY rank"""

CUSTOMER_VALUE_SQL = f"""WITH {CUSTOMER_MART_CTES}
SELECT customer_id, total_orders, total_revenue, customer_segment FROM customer_orders WHERE total_orders > 0"""

FILTER_SEGMENT_SQL = f"""WITH {CUSTOMER_MART_CTES}
SELECT {MART_COLUMNS_SQL} FROM customer_orders"""

REGULAR_CUSTOMERS_SQL = f"{FILTER_SEGMENT_SQL} WHERE customer_segment = 'Regular'"

CUSTOMERS_BY_REVENUE_SQL = f"""WITH {CUSTOMER_MART_CTES}
SELECT row_number() OVER (ORDER BY total_revenue DESC, customer_id, customer_name, email NULLS LAST,
                          city NULLS LAST, country NULLS LAST, customer_since NULLS LAST) AS rank,
       {MART_COLUMNS_SQL}
FROM customer_orders ORDER BY rank"""

REVENUE_OVER_TIME_SQL = f"""WITH {STAGED_ORDERS_CTE}
SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS order_lines,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (WHERE status = 'completed') AS completed_orders,
       coalesce({MONEY_SUM_SQL.format(x="CASE WHEN status = 'completed' THEN line_total END")}, 0.0) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM stg_orders WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1"""

PRODUCT_PERFORMANCE_SQL = f"""WITH {STAGED_ORDERS_CTE},
sales AS (
    SELECT product_name, sum(quantity)::BIGINT AS units, {MONEY_SUM_SQL.format(x='line_total')} AS revenue,
           count(*) AS order_lines
    FROM stg_orders WHERE status = 'completed' GROUP BY product_name),
products AS (
    SELECT product_id, product_name, category,
           round((unit_price - cost_price) / NULLIF(unit_price, 0) * 100 * 100) / 100 AS margin_pct
    FROM raw_products),
catalogue AS (
    SELECT product_name, category, margin_pct FROM (
        SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY product_id) AS rn FROM products)
    WHERE rn = 1)
SELECT s.product_name, s.units, s.revenue, s.order_lines,
       s.product_name IN (SELECT product_name FROM raw_products) AS in_catalogue,
       c.category, c.margin_pct,
       row_number() OVER (ORDER BY s.revenue DESC NULLS LAST, s.product_name) AS revenue_rank
FROM sales s LEFT JOIN catalogue c ON s.product_name = c.product_name"""

REVENUE_BY_PRODUCT_MONTH_SQL = f"""WITH {STAGED_ORDERS_CTE},
sales AS (
    SELECT date_trunc('month', order_date)::DATE AS month, product_name, count(*) AS order_lines,
           count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
           coalesce({MONEY_SUM_SQL.format(x='line_total')}, 0.0) AS revenue
    FROM stg_orders WHERE status = 'completed' AND order_date IS NOT NULL GROUP BY 1, 2),
catalogue AS (
    SELECT product_name, category FROM (
        SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY product_id) AS rn FROM raw_products)
    WHERE rn = 1)
SELECT s.month, s.product_name, c.category, s.order_lines, s.orders, s.units, s.revenue
FROM sales s LEFT JOIN catalogue c ON s.product_name = c.product_name"""

LIFETIME_VALUE_TREND_SQL = f"""WITH {STAGED_ORDERS_CTE}, m AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month,
           coalesce(sum(round(line_total * 1000000)::BIGINT), 0) AS micros
    FROM stg_orders
    WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY 1, 2)
SELECT customer_id, month, micros::DOUBLE / 1000000 AS month_revenue,
       (sum(micros) OVER (PARTITION BY customer_id ORDER BY month
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE / 1000000 AS cumulative_revenue
FROM m"""

CUSTOMER_COHORT_RETENTION_SQL = f"""WITH {STAGED_ORDERS_CTE},
o AS (SELECT *, date_trunc('month', order_date)::DATE AS month FROM stg_orders
      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM o GROUP BY customer_id),
n AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id)::DOUBLE / any_value(cohort_size) AS retention,
       coalesce({MONEY_SUM_SQL.format(x="CASE WHEN status = 'completed' THEN line_total END")}, 0) AS revenue
FROM o JOIN c USING (customer_id) JOIN n USING (cohort_month) GROUP BY cohort_month, month"""

CATEGORY_SALES_TO_VIPS_SQL = f"""WITH {CUSTOMER_MART_CTES},
s AS (
    SELECT product_name, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
           sum(quantity)::BIGINT AS units, coalesce({MONEY_SUM_SQL.format(x="line_total")}, 0) AS revenue,
           coalesce(sum(quantity) FILTER (WHERE line_total IS NOT NULL), 0) AS costed
    FROM stg_orders
    WHERE status = 'completed' AND order_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
          AND customer_id IN (SELECT customer_id FROM customer_orders WHERE customer_segment = 'VIP')
          AND product_name IN (SELECT product_name FROM raw_products WHERE category = 'Lamps')
    GROUP BY product_name),
p AS (SELECT DISTINCT ON (product_name) product_name, cost_price FROM raw_products ORDER BY product_name, product_id)
SELECT row_number() OVER (ORDER BY revenue DESC, product_name) AS rank, product_name, orders, customers, units, revenue,
       revenue - costed * cost_price AS margin
FROM s LEFT JOIN p USING (product_name) ORDER BY rank LIMIT 10"""

# Grouped by each of the eight subsets in turn.
BUILD_SALES_CUBE_SQL = f"""WITH {CUSTOMER_MART_CTES},
l AS (
    SELECT o.*, date_trunc('month', order_date)::DATE AS month,
           (SELECT any_value(customer_segment) FROM customer_orders c WHERE c.customer_id = o.customer_id) AS customer_segment,
           (SELECT arg_min_null(category, product_id) FROM raw_products p WHERE p.product_name = o.product_name) AS category
    FROM stg_orders o WHERE status = 'completed')
""" + "\nUNION ALL\n".join(f"""SELECT {m} AS by_month, {s} AS by_segment, {c} AS by_category,
       {"month" if m else "NULL::DATE"} AS month, {"customer_segment" if s else "NULL"} AS customer_segment,
       {"category" if c else "NULL"} AS category, count(*) AS order_lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers, sum(quantity)::BIGINT AS units,
       coalesce({MONEY_SUM_SQL.format(x="line_total")}, 0) AS revenue
FROM l GROUP BY ALL""" for m in (False, True) for s in (False, True) for c in (False, True))

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {STAGED_ORDERS_CTE},
o AS (SELECT DISTINCT order_id, product_name FROM stg_orders WHERE status = 'completed' AND order_id IS NOT NULL),
n AS (SELECT product_name, count(*) AS n FROM o GROUP BY product_name)
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS orders_together,
       any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM o) / (any_value(x.n) * any_value(y.n)) AS lift
FROM o a JOIN o b ON a.order_id = b.order_id AND a.product_name < b.product_name
     JOIN n x ON x.product_name = a.product_name JOIN n y ON y.product_name = b.product_name
GROUP BY 1, 2"""
