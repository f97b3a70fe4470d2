"""Dashboard figures over the ``customer_orders`` mart (``co``) and staged order lines.

Every figure the pages show is computed here, in Spark, down to the last rounding:
the library stops at a DataFrame.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import (
    money_avg,
    money_sum,
    money_total,
    month_start,
    round_half_away,
    safe_ratio,
    to_micros,
)
from millrace.operators.commerce import status_is
from millrace.operators.ranking import global_rank, top_k
from millrace.session import stored

MART_OUTPUT = ("customer_id", "customer_name", "email", "city", "country", "customer_since",
               "total_orders", "completed_orders", "pending_orders", "cancelled_orders",
               "total_revenue", "first_order_date", "last_order_date", "customer_segment")

def revenue_order():
    """Revenue descending; ties by the row key, then the name."""
    return (F.desc("total_revenue"), F.asc("customer_id"), F.asc("customer_name"))


def _zero(col, kind="bigint"):
    return F.coalesce(col, F.lit(0).cast(kind))


def paying_customers(co: DataFrame) -> DataFrame:
    return co.where(F.col("total_revenue") > 0)


def filter_segment(co: DataFrame, segment: str = "All") -> DataFrame:
    """Mart rows of one segment; 'All' keeps every row."""
    kept = co if segment == "All" else co.where(F.col("customer_segment") == F.lit(segment))
    return kept.select(*MART_OUTPUT)


def overview_kpis(co: DataFrame) -> DataFrame:
    return co.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("total_orders") > 0).alias("active_customers"),
        _zero(money_total(F.col("total_revenue")), "double").alias("total_revenue"),
        _zero(F.sum("total_orders")).alias("total_orders"),
    )


def segment_counts(co: DataFrame) -> DataFrame:
    return (co.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("customer_segment")))


def sales_kpis(co: DataFrame) -> DataFrame:
    totals = co.agg(
        _zero(F.sum("total_orders")).alias("total_orders"),
        _zero(money_total(F.col("total_revenue")), "double").alias("total_revenue"),
        _zero(F.sum("completed_orders")).alias("completed"),
        _zero(F.sum("pending_orders")).alias("pending"),
        _zero(F.sum("cancelled_orders")).alias("cancelled"),
        _zero(money_avg(F.col("total_revenue")), "double").alias("avg_customer_value"),
    )
    rate = F.when(F.col("total_orders") == 0, F.lit(0.0)).otherwise(
        round_half_away(F.col("completed") / F.col("total_orders") * 100.0, 0))
    return totals.withColumn("completion_rate", rate)


# Stacked-bar order of the status totals, with their labels.
STATUS_LABELS = (("Completed", "completed"), ("Pending", "pending"), ("Cancelled", "cancelled"))


def status_breakdown(kpis: DataFrame) -> DataFrame:
    """Status totals as rows with cumulative start/end, zero counts left out.

    Works inside the single KPI row: the kept statuses become an array whose running
    sums are taken with ``aggregate`` before the array is exploded.
    """
    items = F.array(*[F.struct(F.lit(label).alias("status"), F.col(col).cast("bigint").alias("count"))
                      for label, col in STATUS_LABELS])
    kept = F.filter(items, lambda x: x["count"] > 0)
    return (kpis.select(F.posexplode(kept).alias("pos", "item"), kept.alias("kept"))
            .select(
                F.col("item.status").alias("status"),
                F.col("item.count").alias("count"),
                (F.col("pos") + 1).cast("bigint").alias("position"),
                F.aggregate(F.slice("kept", 1, F.col("pos")), F.lit(0).cast("bigint"),
                            lambda acc, x: acc + x["count"]).alias("stack_start"))
            .withColumn("stack_end", F.col("stack_start") + F.col("count")))


def segment_stats(co: DataFrame) -> DataFrame:
    return (co.groupBy("customer_segment").agg(
                F.count(F.lit(1)).alias("customer_count"),
                money_total(F.col("total_revenue")).alias("segment_revenue"),
                F.avg("total_orders").alias("avg_orders"))
            .orderBy(F.desc("segment_revenue"), F.asc("customer_segment")))


def geo_distribution(co: DataFrame) -> DataFrame:
    return (co.groupBy("city", "country").agg(
                F.count(F.lit(1)).alias("customers"),
                money_total(F.col("total_revenue")).alias("revenue"))
            .orderBy(F.desc("revenue"), F.asc_nulls_last("city"), F.asc_nulls_last("country")))


def segment_kpis(co: DataFrame, segment: str = "All") -> DataFrame:
    kept = co if segment == "All" else co.where(F.col("customer_segment") == F.lit(segment))
    agg = kept.agg(
        F.count(F.lit(1)).alias("customers"),
        _zero(money_total(F.col("total_revenue")), "double").alias("revenue"),
        _zero(F.sum("total_orders")).alias("_orders"))
    per_customer = F.when(F.col("customers") == 0, F.lit(0.0)).otherwise(
        round_half_away(F.col("_orders") / F.col("customers"), 1))
    return agg.select(F.lit(segment).alias("segment"), "customers", "revenue",
                      per_customer.alias("orders_per_customer"))


def distinct_segments(co: DataFrame) -> DataFrame:
    """Segments ranked by their highest revenue (at most four rows after the aggregate)."""
    best = co.groupBy("customer_segment").agg(F.max("total_revenue").alias("_best"))
    # One row per segment value (four labels), so an unpartitioned window is bounded.
    w = Window.orderBy(F.desc_nulls_last("_best"), F.asc("customer_segment"))
    return best.select("customer_segment", F.row_number().over(w).cast("bigint").alias("rank"))


def revenue_contribution(co: DataFrame) -> DataFrame:
    """Each paying row's share of the paying total, in percent to 1 place."""
    paying = paying_customers(co)
    total = paying.agg(money_total(F.col("total_revenue")).alias("_total"))  # one row
    return (paying.crossJoin(F.broadcast(total))
            .select("customer_id", "customer_name", "total_revenue",
                    round_half_away(F.col("total_revenue") / F.col("_total") * 100.0, 1)
                    .alias("revenue_pct")))


def avg_order_value(co: DataFrame) -> DataFrame:
    agg = co.agg(_zero(money_total(F.col("total_revenue")), "double").alias("revenue"),
                 _zero(F.sum("completed_orders")).alias("completed_orders"))
    return agg.withColumn("avg_order_value", safe_ratio(F.col("revenue"), F.col("completed_orders")))


def top_customers(co: DataFrame, k: int = 10) -> DataFrame:
    return top_k(paying_customers(co), revenue_order(), k).select(
        "rank", "customer_id", "customer_name", "total_revenue")


def revenue_ranking(co: DataFrame, labelled_top: int = 5) -> DataFrame:
    ranked = global_rank(
        paying_customers(co).select("customer_id", "customer_name", "total_revenue",
                                    "total_orders", "customer_segment"),
        revenue_order())
    return ranked.select("rank", "customer_id", "customer_name", "total_revenue", "total_orders",
                         "customer_segment", (F.col("rank") <= labelled_top).alias("labelled"))


def orders_ranking(co: DataFrame) -> DataFrame:
    order = (F.desc("total_orders"), F.desc("total_revenue"), F.asc("customer_id"), F.asc("customer_name"))
    ranked = global_rank(
        paying_customers(co).select("customer_id", "customer_name", "total_orders",
                                    "total_revenue", "customer_segment"), order)
    return ranked.select("rank", "customer_id", "customer_name", "total_orders", "total_revenue",
                         "customer_segment")


def customer_details(co: DataFrame, segment: str = "All") -> DataFrame:
    kept = co if segment == "All" else co.where(F.col("customer_segment") == F.lit(segment))
    # Repeated customer ids tie on revenue, id and name; e-mail and city make the order total.
    ranked = global_rank(
        kept.select("customer_id", "customer_name", "email", "city", "customer_segment",
                    "total_orders", "total_revenue", "completed_orders", "pending_orders"),
        (*revenue_order(), F.asc_nulls_last("email"), F.asc_nulls_last("city")))
    return ranked.select("rank", "customer_id", "customer_name", "email", "city", "customer_segment",
                         "total_orders", "total_revenue", "completed_orders", "pending_orders")


def customer_value(co: DataFrame) -> DataFrame:
    return co.where(F.col("total_orders") > 0).select(
        "customer_id", "total_orders", "total_revenue", "customer_segment")


def customers_by_revenue(co: DataFrame) -> DataFrame:
    # After revenue, id, name and e-mail, city, country and signup date make the order total.
    order = (*revenue_order(), F.asc_nulls_last("email"), F.asc_nulls_last("city"),
             F.asc_nulls_last("country"), F.asc_nulls_last("customer_since"))
    ranked = global_rank(co.select(*MART_OUTPUT), order)
    return ranked.select("rank", *MART_OUTPUT)


def spread(rows: DataFrame, *columns: str, size: int = 1_000_000) -> DataFrame:
    """``rows`` dealt out by ``columns`` to partitions of ``size`` rows at most, on average.

    Grouping by these columns then takes as much memory in a task for any number of rows.
    """
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(tasks, rows.count() // size + 1), *columns)


def revenue_over_time(stg_orders: DataFrame, start=None, end=None, products=None) -> DataFrame:
    """Monthly lines, orders, completed orders, completed revenue and customers.

    ``start``/``end`` bound the order date (inclusive); ``products`` keeps only the named
    products.
    """
    rows = stg_orders.where(F.col("order_date").isNotNull())
    if products is not None:
        rows = rows.where(F.col("product_name").isin(*products))
    if start is not None:
        rows = rows.where(F.col("order_date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("order_date") <= F.lit(end).cast("date"))
    rows = rows.select(month_start(F.col("order_date")).alias("month"), "order_id", "customer_id", "line_total",
                       status_is("completed").alias("completed"))
    totals = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("order_lines"),
        _zero(money_sum(F.when(F.col("completed"), F.col("line_total"))), "double").alias("revenue"))
    orders = (spread(rows.where(F.col("order_id").isNotNull()), "month", "order_id")
              .groupBy("month", "order_id").agg(F.max("completed").alias("completed"))
              .groupBy("month").agg(F.count(F.lit(1)).alias("orders"), F.count_if("completed").alias("completed_orders")))
    customers = (spread(rows.where(F.col("customer_id").isNotNull()), "month", "customer_id")
                 .select("month", "customer_id").distinct().groupBy("month").agg(F.count(F.lit(1)).alias("customers")))
    return (totals.join(orders, "month", "left").join(customers, "month", "left")
            .select("month", "order_lines", _zero(F.col("orders")).alias("orders"),
                    _zero(F.col("completed_orders")).alias("completed_orders"), "revenue",
                    _zero(F.col("customers")).alias("customers"))
            .orderBy("month"))


def approx_monthly_customers(stg_orders: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month, with exact line counts."""
    return (stg_orders.where(F.col("order_date").isNotNull())
            .groupBy(month_start(F.col("order_date")).alias("month")).agg(
                F.approx_count_distinct("customer_id", rsd).alias("customers"),
                F.count(F.lit(1)).alias("order_lines"))
            .orderBy("month"))


def product_performance(stg_orders: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Completed sales per product name, with catalogue category and margin, ranked by revenue.

    Sales are aggregated per name before meeting the catalogue, and the catalogue is
    reduced to one row per name (the smallest product_id), so a name shared by two
    products is not counted twice.
    """
    sales = (stg_orders.where(status_is("completed")).groupBy("product_name").agg(
        F.sum("quantity").alias("units"),
        money_sum(F.col("line_total")).alias("revenue"),
        F.count(F.lit(1)).alias("order_lines")))
    catalogue = (stg_products.groupBy("product_name").agg(
        F.min(F.struct("product_id", "category", "margin_pct")).alias("_p"))
        .select("product_name", F.col("_p.category").alias("category"),
                F.col("_p.margin_pct").alias("margin_pct"), F.lit(True).alias("in_catalogue")))
    joined = sales.join(catalogue, "product_name", "left").withColumn(
        "in_catalogue", F.coalesce(F.col("in_catalogue"), F.lit(False)))
    ranked = global_rank(joined, (F.desc_nulls_last("revenue"), F.asc("product_name")), "revenue_rank")
    return ranked.select("product_name", "units", "revenue", "order_lines", "in_catalogue",
                         "category", "margin_pct", "revenue_rank")


def revenue_by_product_month(stg_orders: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Completed sales per calendar month and product name, with the catalogue category.

    Lines are reduced per (month, product) before meeting the catalogue, which is reduced
    to one row per name (the smallest product_id).
    """
    sales = (stg_orders.where(status_is("completed") & F.col("order_date").isNotNull())
             .groupBy(month_start(F.col("order_date")).alias("month"), "product_name").agg(
                 F.count(F.lit(1)).alias("order_lines"),
                 F.count_distinct("order_id").alias("orders"),
                 F.sum("quantity").alias("units"),
                 _zero(money_sum(F.col("line_total")), "double").alias("revenue")))
    catalogue = (stg_products.groupBy("product_name")
                 .agg(F.min(F.struct("product_id", "category")).alias("_p"))
                 .select("product_name", F.col("_p.category").alias("category")))
    return (sales.join(catalogue, "product_name", "left")
            .select("month", "product_name", "category", "order_lines", "orders", "units", "revenue"))


def lifetime_value_trend(stg_orders: DataFrame) -> DataFrame:
    """Running completed revenue per customer, month by month.

    The window is partitioned by customer over that customer's months, so its
    partitions are small however many lines a customer has.
    """
    monthly = (stg_orders.where(status_is("completed") & F.col("customer_id").isNotNull()
                                & F.col("order_date").isNotNull())
               .groupBy("customer_id", month_start(F.col("order_date")).alias("month"))
               .agg(_zero(F.sum(to_micros(F.col("line_total")).cast("decimal(28,0)")), "decimal(38,0)").alias("_micros")))
    w = (Window.partitionBy("customer_id").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select(
        "customer_id", "month",
        (F.col("_micros").cast("double") / 1e6).alias("month_revenue"),
        (F.sum("_micros").over(w).cast("double") / 1e6).alias("cumulative_revenue"))


def cohort_retention(stg_orders: DataFrame) -> DataFrame:
    """Per cohort (customers by the month of their first order) and month since: who orders again, and for how much.

    Lines are reduced to one row per customer and month first, so the windows hold a
    customer's months, then a cohort's months, however many lines there are.
    """
    monthly = (stg_orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
               .groupBy("customer_id", month_start(F.col("order_date")).alias("month"))
               .agg(_zero(money_sum(F.when(status_is("completed"), F.col("line_total"))), "double").alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("bigint")  # whole, as both are first days
    active = (monthly.withColumn("cohort_month", first).groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers"), money_sum(F.col("revenue")).alias("revenue")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue")


def explore_product_sales(stg_orders: DataFrame, co: DataFrame, stg_products: DataFrame, start=None, end=None,
                          segment: str | None = None, products: DataFrame | None = None, k: int = 10) -> DataFrame:
    """The ``k`` products with the greatest completed revenue, with margin, under the filters in use.

    ``start`` and ``end`` bound the order date (inclusive), ``segment`` is the customer's and
    ``products`` a table of names. The last two are semi joins below the aggregate: a line
    counts once, however often its customer or product is listed. Only the ``k`` products
    are looked up in the catalogue; the cost is that of the least product_id of the name.
    """
    lines = stg_orders.where(status_is("completed"))
    if start is not None:
        lines = lines.where(F.col("order_date") >= F.lit(start).cast("date"))
    if end is not None:
        lines = lines.where(F.col("order_date") <= F.lit(end).cast("date"))
    if segment is not None:
        lines = lines.join(co.where(F.col("customer_segment") == segment), "customer_id", "left_semi")
    if products is not None:
        lines = lines.join(products, "product_name", "left_semi")
    sold = lines.groupBy("product_name").agg(
        F.count_distinct("order_id").alias("orders"), F.count_distinct("customer_id").alias("customers"),
        F.sum("quantity").alias("units"), _zero(money_sum(F.col("line_total")), "double").alias("revenue"),
        _zero(F.sum(F.when(F.col("line_total").isNotNull(), F.col("quantity"))), "bigint").alias("_costed"))
    top = top_k(sold, (F.desc("revenue"), F.asc("product_name")), k)
    costs = (stg_products.groupBy("product_name").agg(F.min(F.struct("product_id", "cost_price")).alias("_p"))
             .select("product_name", "_p.cost_price"))
    return top.join(costs, "product_name", "left").select(
        "rank", "product_name", "orders", "customers", "units", "revenue",
        (F.col("revenue") - F.col("_costed") * F.col("cost_price")).alias("margin")).orderBy("rank")


def sales_cube(stg_orders: DataFrame, co: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Completed sales by every combination of month, customer segment and product category.

    ``by_month``, ``by_segment`` and ``by_category`` say which of the three a row is for, as
    NULL is a value of each. Segments and categories are looked up in tables of one row per
    customer and per product name, so a line counts once.
    """
    segments = co.groupBy("customer_id").agg(F.max("customer_segment").alias("customer_segment"))
    categories = (stg_products.groupBy("product_name").agg(F.min(F.struct("product_id", "category")).alias("_p"))
                  .select("product_name", "_p.category"))
    lines = stored(
        stg_orders.where(status_is("completed")).withColumn("month", month_start(F.col("order_date")))
        .join(segments, "customer_id", "left").join(categories, "product_name", "left")
        .select("month", "customer_segment", "category", "order_id", "customer_id", "quantity", "line_total"), "sales-lines")
    by = ("month", "customer_segment", "category")
    subset = ("by_month", "by_segment", "by_category")
    totals = lines.cube(*by).agg(
        *((F.grouping(c) == 0).alias(name) for c, name in zip(by, subset, strict=True)),
        F.count(F.lit(1)).alias("order_lines"), F.sum("quantity").alias("units"),
        _zero(money_sum(F.col("line_total")), "double").alias("revenue"))

    def row(chosen: tuple[bool, ...]) -> Column:
        return F.struct(*(F.lit(kept).alias(name) for name, kept in zip(subset, chosen, strict=True)),
                        *(F.when(F.lit(kept), F.col(c)).alias(c) for c, kept in zip(by, chosen, strict=True)))

    def distinct(column: str, name: str) -> DataFrame:
        """Each id is brought together with all its sales, so it adds one to every row of the cube that it is in."""
        sets = [F.collect_set(row(chosen)).alias(f"_{n}") for n, chosen in enumerate(product((False, True), repeat=len(by)))]
        held = spread(lines.where(F.col(column).isNotNull()), column).groupBy(column).agg(*sets)
        return (held.select(F.inline(F.flatten(F.array(*(f"_{n}" for n in range(len(sets)))))))
                .groupBy(*subset, *by).agg(F.count(F.lit(1)).alias(name)))

    counted = (totals.unionByName(distinct("order_id", "orders"), allowMissingColumns=True)
               .unionByName(distinct("customer_id", "customers"), allowMissingColumns=True))
    return counted.groupBy(*subset, *by).agg(
        F.max("order_lines").alias("order_lines"), _zero(F.max("orders")).alias("orders"),
        _zero(F.max("customers")).alias("customers"), F.max("units").alias("units"), F.max("revenue").alias("revenue"))


def products_bought_together(stg_orders: DataFrame) -> DataFrame:
    """Pairs of products in the same completed order, and how much more often than chance (``lift``).

    Lines are reduced to one per order and product before they are paired.
    """
    held = (stg_orders.where(status_is("completed") & F.col("order_id").isNotNull())
            .select("order_id", "product_name").distinct())
    a, b = (held.withColumnRenamed("product_name", name) for name in ("product_a", "product_b"))
    pairs = (a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    counts = held.groupBy("product_name").agg(F.count(F.lit(1)).alias("n"))
    orders = held.agg(F.count_distinct("order_id").alias("_orders"))  # one row
    for name in ("a", "b"):
        pairs = pairs.join(counts.toDF(f"product_{name}", f"orders_{name}"), f"product_{name}")
    lift = F.col("orders_together") * F.col("_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.crossJoin(F.broadcast(orders)).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
