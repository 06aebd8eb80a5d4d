"""Cross-series features: monthly totals of a grouping column joined back onto rows.

A window ``sum over (fecha, g)`` would shuffle the whole panel once per
grouping column and put a hot value (a customer holding a tenth of all rows)
into one task.  Instead each total is a grouped aggregation, which combines
partially on the map side down to one row per (fecha, g) and task, and is
joined back.  The totals table is broadcast when its size is proven
small, so the panel keeps its series partitioning; beyond that bound it is a
shuffle join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import col_, row_mean, safe_div
from panelcast.operators.panel import fits_broadcast


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left") -> DataFrame:
    """Join a derived table, broadcasting it only when its size is proven small."""
    if fits_broadcast(small):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def join_totals(panel: DataFrame, totals: DataFrame, group: str) -> DataFrame:
    """Join totals with one row per (fecha, ``group``) onto the rows of ``panel``.

    Too many totals to broadcast are joined by ``group`` alone, with the months of each value in a map.  A panel
    that is split by product then stays where it is when the totals are those of products.
    """
    if fits_broadcast(totals):
        return panel.join(F.broadcast(totals), ["fecha", group], "left")
    names = [c for c in totals.columns if c not in ("fecha", group)]
    months = F.map_from_entries(F.collect_list(F.struct("fecha", F.struct(*names)))).alias("_months")
    by_value = totals.filter(F.col("fecha").isNotNull()).groupBy(group).agg(months)
    found = F.try_element_at("_months", F.col("fecha"))
    return (panel.join(by_value.hint("shuffle_hash"), group, "left")
                 .withColumns({c: found[c] for c in names}).drop("_months"))


def monthly_totals(panel: DataFrame, group: str, value: str = "tn", name: str | None = None) -> DataFrame:
    """Sum of ``value`` per (fecha, group) over rows whose group is not NULL."""
    name = name or f"{value}_{group}_vendidas"
    return (panel.filter(F.col(group).isNotNull()).groupBy("fecha", group)
                 .agg(F.sum(value).alias(name)))


def add_monthly_totals(panel: DataFrame, groups: list[str], value: str = "tn",
                       totals_from: DataFrame | None = None) -> DataFrame:
    """``{value}_{g}_vendidas`` on every row: the month's total of its ``g`` value (NULL when g is).

    For a filtered panel, ``totals_from`` can name the whole one, so that totals still cover all rows.
    """
    out = panel
    for g in groups:
        out = join_totals(out, monthly_totals(panel if totals_from is None else totals_from, g, value), g)
    return out


def row_ratio(value, total, scale: float = 1000.0):
    """scale * value / (total + 1); NULL when the divisor is 0 or an operand is NULL."""
    return safe_div(F.lit(scale) * col_(value), col_(total) + 1)


def monthly_value_map(panel: DataFrame, group: str, value: str = "tn") -> DataFrame:
    """One row per month: a map from each non-null group value of the month to its total.

    The map holds one entry per distinct group value present in the month, so
    it is bounded by the number of categories, not by the row count.
    """
    t = monthly_totals(panel, group, value, "_t")
    months = panel.select("fecha").distinct()
    maps = t.groupBy("fecha").agg(F.map_from_entries(F.collect_list(F.struct(F.col(group).cast("string"), "_t"))).alias(f"{group}_totals"))
    empty = F.create_map().cast(f"map<string,double>")
    return (months.join(maps, "fecha", "left")
                  .select("fecha", F.coalesce(F.col(f"{group}_totals"), empty).alias(f"{group}_totals")))


def monthly_value_vector(panel: DataFrame, group: str, value: str = "tn") -> DataFrame:
    """One row per month: a vector with the total of each group value in text order, 0 without rows."""
    totals = F.col(f"{group}_totals")
    values = F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.map_keys(totals)).over(Window.partitionBy()))))
    return (monthly_value_map(panel, group, value).withColumn("_values", values)
            .select("fecha", array_to_vector(F.transform("_values", lambda v: F.coalesce(
                F.try_element_at(totals, v), F.lit(0.0)))).alias(f"{group}_totals")))


def top_products_by_month_totals(panel: DataFrame, k: int = 10, value: str = "tn") -> DataFrame:
    """The k products with the largest total in the panel's last month, and their totals per month."""
    last = panel.agg(F.max("fecha")).first()[0]
    last_totals = (panel.filter(F.col("fecha") == F.lit(last)).groupBy("product_id")
                        .agg(F.sum(value).alias("_s")))
    top = last_totals.orderBy(F.desc("_s"), F.asc("product_id")).limit(k).collect()
    ids = [r["product_id"] for r in top]
    monthly = (panel.filter(F.col("product_id").isin(ids))
                    .groupBy("fecha", "product_id").agg(F.sum(value).alias("_m")))
    # Every month with each of the (at most k) chosen products, rank 1 first.
    chosen = F.array(*[F.struct(F.lit(i + 1).alias("rank"), F.lit(pid).cast("bigint").alias("product_id"))
                       for i, pid in enumerate(ids)]) if ids else F.array().cast("array<struct<rank:int,product_id:bigint>>")
    grid = panel.select("fecha").distinct().select("fecha", F.inline(chosen))
    return (grid.join(monthly, ["fecha", "product_id"], "left")
                .select("fecha", "rank", "product_id", F.coalesce("_m", F.lit(0.0)).alias("total_tn")))


def add_share_weights(panel: DataFrame, value: str = "tn") -> DataFrame:
    """customer_weight, product_weight (shares of the month total) and weight_mean (+0.5)."""
    month = panel.groupBy("fecha").agg(F.sum(value).alias("_month"))
    cust = panel.groupBy("fecha", "customer_id").agg(F.sum(value).alias("_cust"))
    prod = panel.groupBy("fecha", "product_id").agg(F.sum(value).alias("_prod"))
    j = join_totals(join_totals(join_small(panel, month, "fecha"), cust, "customer_id"), prod, "product_id")
    j = j.withColumns({"customer_weight": safe_div("_cust", "_month"),
                       "product_weight": safe_div("_prod", "_month")})
    return j.withColumn("weight_mean", row_mean(["customer_weight", "product_weight"]) + 0.5) \
            .drop("_month", "_cust", "_prod")


def monthly_totals_table(panel: DataFrame, groups: list[str], value: str = "tn") -> DataFrame:
    """Every (fecha, g) total for all groups, in one table.

    The result has a row per month and non-null value of each group, with that group's column set, the others
    NULL and ``_g_{g} = 0`` marking the group.  Grouping sets copy each row once per group, so rows are summed
    first: by product and its attributes, which vary together, and apart from these by customer.
    """
    sides = [[g for g in groups if g != "customer_id"], [g for g in groups if g == "customer_id"]]
    tables = [panel.groupBy("fecha", *side).agg(F.sum(value).alias("_sum"))
              .groupingSets([[F.col("fecha"), F.col(g)] for g in side], "fecha", *side)
              .agg(F.sum("_sum").alias("_total"), *[F.grouping(g).alias(f"_g_{g}") for g in side])
              for side in sides if side]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def totals_of(table: DataFrame, group: str, value: str = "tn") -> DataFrame:
    """The ``{value}_{group}_vendidas`` slice of :func:`monthly_totals_table` (NULL group values dropped)."""
    return (table.filter((F.col(f"_g_{group}") == 0) & F.col(group).isNotNull())
                 .select("fecha", group, F.col("_total").alias(f"{value}_{group}_vendidas")))
