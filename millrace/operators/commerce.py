"""Shop orders, customers and products: staging models and the two customer marts.

Staging is row-level clean-up (no filter, no dedup). ``orders_summary`` aggregates
order lines per customer; ``customer_orders`` left-joins customers to that summary.
The aggregate runs before the join, so the join is customer-grain on both sides and
a customer with a large share of the order lines costs nothing extra there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import customer_segment, load_time, money_sum, parse_iso_date, round_half_away, safe_ratio

# Order statuses the staging model accepts, compared exactly (case and blanks matter).
ACCEPTED_STATUSES = ("completed", "pending", "cancelled")

# Raw order-line columns in file order.
RAW_ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "product_name", "quantity", "unit_price", "status")


def stage_orders(raw: DataFrame, now=None) -> DataFrame:
    """One row per raw order line, typed; ``line_total`` = quantity * unit_price, unrounded."""
    return raw.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        parse_iso_date(F.col("order_date").cast("string")).alias("order_date"),
        F.col("product_name").cast("string").alias("product_name"),
        F.col("quantity").cast("bigint").alias("quantity"),
        F.col("unit_price").cast("double").alias("unit_price"),
        (F.col("quantity").cast("double") * F.col("unit_price").cast("double")).alias("line_total"),
        F.col("status").cast("string").alias("status"),
        load_time(now).alias("loaded_at"),
    )


def stage_customers(raw: DataFrame, now=None) -> DataFrame:
    """One row per raw customer row; e-mail lower-cased, signup text typed as a date."""
    return raw.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "customer_name",
        F.lower("email").alias("email"),
        "city",
        "country",
        parse_iso_date(F.col("created_at").cast("string")).alias("created_at"),
        load_time(now).alias("loaded_at"),
    )


def stage_products(raw: DataFrame, now=None) -> DataFrame:
    """Catalogue rows with margin and margin as a percentage of the price (2 places)."""
    margin = F.col("unit_price") - F.col("cost_price")
    return raw.select(
        "product_id", "product_name", "category", "unit_price", "cost_price",
        margin.alias("margin"),
        round_half_away(safe_ratio(margin, F.col("unit_price")) * 100.0, 2).alias("margin_pct"),
        "supplier",
        load_time(now).alias("loaded_at"),
    )


def status_is(status: str):
    return F.col("status") == F.lit(status)


def order_metrics() -> list[Column]:
    """A customer's figures from their staged order lines.

    ``total_orders`` counts distinct order ids; the status counts count lines, so a
    repeated line counts again. Revenue comes from completed lines only.
    """
    return [
        F.count_distinct("order_id").alias("total_orders"),
        F.count_if(status_is("completed")).alias("completed_orders"),
        F.count_if(status_is("pending")).alias("pending_orders"),
        F.count_if(status_is("cancelled")).alias("cancelled_orders"),
        money_sum(F.when(status_is("completed"), F.col("line_total")).otherwise(F.lit(0.0))).alias("total_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ]


def orders_summary(stg_orders: DataFrame, now=None) -> DataFrame:
    """One row of ``order_metrics`` per customer_id (NULL is a group)."""
    return stg_orders.groupBy("customer_id").agg(*order_metrics(), load_time(now).alias("updated_at"))


MART_MEASURES = ("total_orders", "completed_orders", "pending_orders", "cancelled_orders", "total_revenue")


def customer_orders(stg_customers: DataFrame, summary: DataFrame, now=None) -> DataFrame:
    """Every staged customer row with its order metrics and segment.

    Orders of unknown or NULL customers drop out. Measures are zero-filled, dates stay
    NULL, and the segment is computed on the count before zero-fill.
    """
    s = summary.select("customer_id", *MART_MEASURES, "first_order_date", "last_order_date")
    joined = stg_customers.join(s, "customer_id", "left")
    zero = {"total_revenue": F.lit(0.0)}
    return joined.select(
        "customer_id", "customer_name", "email", "city", "country",
        F.col("created_at").alias("customer_since"),
        *[F.coalesce(F.col(m), zero.get(m, F.lit(0).cast("bigint"))).alias(m) for m in MART_MEASURES],
        "first_order_date", "last_order_date",
        customer_segment(F.col("total_orders")).alias("customer_segment"),
        load_time(now).alias("updated_at"),
    )


def of_customers(df: DataFrame, customers: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of the given customers, or the others with ``left_anti``; a NULL id is one of them."""
    return df.join(customers, df["customer_id"].eqNullSafe(customers["customer_id"]), how)


def merge_orders(old: DataFrame, new: DataFrame) -> DataFrame:
    """Figures of every customer with a ``new`` staged line, before it and from all lines together.

    Only the old lines of these customers are aggregated again: orders are counted by their
    ids, which a summary no longer has.
    """
    touched = new.select("customer_id").distinct()
    lines = (of_customers(old, touched).withColumn("is_new", F.lit(False))
             .unionByName(new.withColumn("is_new", F.lit(True))))
    before = ~F.col("is_new")
    figures = lines.groupBy("customer_id").agg(
        F.count_if("is_new").alias("new_lines"), F.count_if(before).alias("_old_lines"),
        F.count_distinct(F.when(before, F.col("order_id"))).alias("orders_before"),
        F.coalesce(money_sum(F.when(before & status_is("completed"), F.col("line_total"))), F.lit(0.0)).alias("revenue_before"),
        *order_metrics())
    return figures.select(
        "customer_id", "new_lines", "orders_before", "revenue_before",
        customer_segment(F.when(F.col("_old_lines") > 0, F.col("orders_before"))).alias("segment_before"),
        *MART_MEASURES, "first_order_date", "last_order_date", customer_segment(F.col("total_orders")).alias("customer_segment"))


def orphan_orders(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Per customer id that has order lines but no customer row: lines, orders, completed revenue.

    Lines are aggregated per customer first, so the anti join compares two
    customer-grain inputs and a customer with many lines costs one row there.
    """
    per_customer = (raw_orders.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(
                        F.count(F.lit(1)).alias("order_lines"),
                        F.count_distinct("order_id").alias("orders"),
                        F.coalesce(money_sum(F.when(status_is("completed"),
                                                    F.col("quantity") * F.col("unit_price"))),
                                   F.lit(0.0)).alias("completed_revenue")))
    known = raw_customers.select("customer_id").where(F.col("customer_id").isNotNull())
    return per_customer.join(known, "customer_id", "left_anti").select(
        "customer_id", "order_lines", "orders", "completed_revenue")


# Rules checked in order; a line is quarantined under the first one it breaks.
ORDER_RULES = ("order_id_null", "customer_id_null", "order_date_invalid", "status_not_accepted")


def invalid_order_reason():
    date = parse_iso_date(F.col("order_date"))
    return (F.when(F.col("order_id").isNull(), "order_id_null")
            .when(F.col("customer_id").isNull(), "customer_id_null")
            .when(date.isNull(), "order_date_invalid")
            .when(F.col("status").isNotNull() & ~F.col("status").isin(*ACCEPTED_STATUSES),
                  "status_not_accepted"))


def split_invalid_orders(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined lines with ``reason``, lines that break no rule)."""
    flagged = raw.select(*RAW_ORDER_COLUMNS, invalid_order_reason().alias("reason"))
    bad = flagged.where(F.col("reason").isNotNull())
    good = flagged.where(F.col("reason").isNull()).drop("reason")
    return bad, good
