"""Completion of the monthly demand panel.

A panel has one row per (product_id, customer_id, fecha).  The raw facts are
sparse: a month without a fact means no sale.  Three completion rules exist:

* :func:`build_demand_panel` - each product with each customer for every month
  both were active (the rule used for training);
* :func:`complete_full_grid` - every pair ever seen, from its first month to
  the last month, attributes carried forward;
* :func:`complete_started_pairs` - every product with every customer once both
  had started, no end limit.

Plan shape: active months are expanded per entity with
``explode(sequence(first, last))`` (no range join).  Products times customers
is far larger than the facts, so its rows are never shuffled, sorted or stored
to complete the panel.  What is dealt to the tasks is one line per product and
month that holds the facts of that month; each task then pairs its lines with
the month's customers, a small table.  All lines of a product go to one task,
so the window features of a series that follow need no shuffle either.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions import date_to_periodo

SERIES = ["product_id", "customer_id"]
PANEL_KEY = ["product_id", "customer_id", "fecha"]
ATTRIBUTES = ["cat1", "cat2", "cat3", "brand", "sku_size"]
PANEL_COLUMNS = ["product_id", "customer_id", "fecha", "periodo", "plan_precios_cuidados",
                 "cust_request_qty", "cust_request_tn", "tn", "stock_final",
                 "cat1", "cat2", "cat3", "brand", "sku_size"]

#: Largest side, in bytes of its values as text, that is broadcast.
BROADCAST_BYTES = 64 << 20

#: Panel rows that a task builds, and the most tasks they are dealt to.
ROWS_PER_TASK = 1_000_000
MOST_TASKS = 20_000

#: Customers of a month that are kept in one list.
CUSTOMERS_PER_LIST = 10_000

NUMBERS = ["plan_precios_cuidados", "cust_request_qty", "cust_request_tn", "tn"]

#: Parts each month of a stored panel is split into by product.
PRODUCT_BUCKETS = 16


def product_bucket():
    """The part of a month's panel that holds a product."""
    return F.pmod(F.xxhash64("product_id"), F.lit(PRODUCT_BUCKETS)).cast("int")


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """True when the values of ``df`` take at most ``max_bytes`` as text."""
    size = df.agg(F.sum(F.octet_length(F.struct("*").cast("string")))).first()[0]
    return (size or 0) <= max_bytes


def month_bounds(facts: DataFrame) -> tuple[dt.date, dt.date]:
    """Least and greatest fact month (two scalars to the driver)."""
    row = facts.agg(F.min("fecha").alias("lo"), F.max("fecha").alias("hi")).first()
    return row["lo"], row["hi"]


def month_sequence(first, last):
    return F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))


def active_ranges(facts: DataFrame, key: str) -> DataFrame:
    """First and last fact month and the count of distinct months per id."""
    return facts.groupBy(key).agg(
        F.min("fecha").alias("first_month"),
        F.max("fecha").alias("last_month"),
        F.countDistinct("fecha").alias("n_months"),
    )


def product_months(facts: DataFrame, lo, hi, ranges: DataFrame | None = None) -> DataFrame:
    r = active_ranges(facts, "product_id") if ranges is None else ranges
    return r.select("product_id", month_sequence(
        F.greatest("first_month", F.lit(lo)), F.least("last_month", F.lit(hi))).alias("fecha"))


def customer_last_month(extend_from: dt.date | None, extend_to: dt.date | None):
    """A customer's last active month, extended to ``extend_to`` when it is at or after ``extend_from``."""
    last = F.col("last_month")
    if extend_from is not None and extend_to is not None:
        last = F.when(last >= F.lit(extend_from), F.greatest(last, F.lit(extend_to))).otherwise(last)
    return last


def customer_months(facts: DataFrame, lo, hi, extend_from: dt.date | None,
                    extend_to: dt.date | None, ranges: DataFrame | None = None) -> DataFrame:
    r = active_ranges(facts, "customer_id") if ranges is None else ranges
    last = customer_last_month(extend_from, extend_to)
    return r.select("customer_id", month_sequence(
        F.greatest("first_month", F.lit(lo)), F.least(last, F.lit(hi))).alias("fecha"))


def panel_months(facts: DataFrame, extend_from: dt.date | None = dt.date(2019, 9, 1),
                 extend_to: dt.date | None = dt.date(2020, 1, 1)) -> DataFrame:
    """The months of the demand panel, from the active ranges alone."""
    lo, hi = month_bounds(facts)
    return product_months(facts, lo, hi).select("fecha").intersect(
        customer_months(facts, lo, hi, extend_from, extend_to).select("fecha"))


def _panel_size(product_rows: DataFrame, customer_rows: DataFrame) -> tuple[int, int]:
    """Rows of the panel of these product months and customer months, and the most customers of a month."""
    counts = (product_rows.groupBy("fecha").agg(F.count("*").alias("products"))
              .join(customer_rows.groupBy("fecha").agg(F.count("*").alias("customers")), "fecha")
              .agg(F.sum(F.col("products") * F.col("customers")), F.max("customers")).first())
    return counts[0] or 0, counts[1] or 0


def _tasks(df: DataFrame, rows: int) -> int:
    """Number of tasks for so many panel rows: all cores are busy, and the rows of a task fit its memory."""
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(usual, rows // 50_000), min(MOST_TASKS, rows // ROWS_PER_TASK))


def pair_with_customers(product_rows: DataFrame, customer_rows: DataFrame, facts: DataFrame, by_month: bool = False,
                        store: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Each row of ``product_rows`` with each customer of its month, and the numbers of their fact.

    ``product_rows`` has (product_id, fecha) and any other columns, ``customer_rows`` (customer_id, fecha).
    ``_fact`` is 1 on rows with a fact; on others it is NULL, as are the numbers.  ``store`` may keep the lines of
    products and months, whose size is that of the facts, so that several readers share them.  Rows come split by
    product, or by month if ``by_month``, which suits tables stored by month.
    """
    rows, customers = _panel_size(product_rows, customer_rows)
    lists = max(1, math.ceil(customers / CUSTOMERS_PER_LIST))
    in_list = F.pmod(F.xxhash64("customer_id"), F.lit(lists)).cast("int").alias("_list")

    # The product months are split by product too, so facts stay where they are for the join.
    sold = (facts.repartition("product_id").groupBy(*PANEL_KEY).agg(*[F.max(c).alias(c) for c in NUMBERS])
            .groupBy("product_id", "fecha", in_list)
            .agg(F.collect_list(F.struct("customer_id", F.lit(1).alias("_fact"), *NUMBERS)).alias("_sold")))
    lines = (product_rows.withColumn("_list", F.explode(F.sequence(F.lit(0), F.lit(lists - 1))))
             .join(sold, ["product_id", "fecha", "_list"], "left"))
    if store is not None:
        lines = store(lines)
    n = _tasks(lines, rows)
    lines = lines.repartitionByRange(n, "fecha", "product_id") if by_month else lines.repartition(n, "product_id")

    of_month = customer_rows.groupBy("fecha", in_list).agg(F.array_sort(F.collect_list("customer_id")).alias("_customers"))
    paired = lines.join(F.broadcast(of_month) if fits_broadcast(of_month) else of_month, ["fecha", "_list"])
    buyers = F.coalesce(F.col("_sold.customer_id"), F.array().cast("array<bigint>"))
    # Customers with a fact come first, so that the shorter lists of numbers end where theirs do; the rest is NULL.
    everyone = F.concat(buyers, F.array_except("_customers", buyers))
    names = ["_fact", *NUMBERS]
    numbers = [F.coalesce(F.col(f"_sold.{c}"), F.array().cast(
        "array<int>" if c in ("_fact", "plan_precios_cuidados") else "array<double>")) for c in names]
    return paired.select(*product_rows.columns, F.inline(F.arrays_zip(everyone, *numbers)).alias("customer_id", *names))


def pair_with_buyers(product_rows: DataFrame, customer_rows: DataFrame, facts: DataFrame) -> DataFrame:
    """The rows of :func:`pair_with_customers` that have a fact, and one row of each product and month without any.

    The rows left out add nothing to sums and greatest values over a product's customers.  So such totals cost as
    much as the facts, and not as much as products times customers.
    """
    sold = facts.groupBy(*PANEL_KEY).agg(F.lit(1).alias("_fact"), *[F.max(c).alias(c) for c in NUMBERS])
    months = customer_rows.groupBy("fecha").agg(F.min("customer_id").alias("_anyone"))
    return (product_rows.join(F.broadcast(months), "fecha").join(sold, ["product_id", "fecha"], "left")
            .select(*product_rows.columns, F.coalesce("customer_id", "_anyone").alias("customer_id"), "_fact", *NUMBERS))


def summed_customers(facts: DataFrame) -> DataFrame:
    """One fact per product and month, under its smallest customer id: measures summed, the greatest price plan."""
    return facts.groupBy("product_id", "fecha").agg(
        F.min("customer_id").alias("customer_id"), F.max("plan_precios_cuidados").alias("plan_precios_cuidados"),
        *[F.sum(c).alias(c) for c in ("cust_request_qty", "cust_request_tn", "tn")])


def build_product_totals(facts: DataFrame, stocks: DataFrame, products: DataFrame) -> DataFrame:
    """The demand panel with one row for each product and month, which holds the sums over its customers.

    It serves every total of products and of their attributes.  Facts are summed before anything is joined, so what
    is shuffled are products and months.
    """
    lo, hi = month_bounds(facts)
    return panel_from_ranges(summed_customers(facts), stocks, products, active_ranges(facts, "product_id"),
                             active_ranges(facts, "customer_id"), lo, hi, idle=False)


def with_attributes(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product attributes, NULL for unknown products, without a shuffle while the master is small."""
    known = products.select("product_id", *ATTRIBUTES)
    return df.join(F.broadcast(known) if fits_broadcast(known) else known, "product_id", "left")


def build_demand_panel(facts: DataFrame, stocks: DataFrame, products: DataFrame,
                       extend_from: dt.date | None = dt.date(2019, 9, 1),
                       extend_to: dt.date | None = dt.date(2020, 1, 1), by_month: bool = False,
                       store: Callable[[DataFrame], DataFrame] | None = None, idle: bool = True) -> DataFrame:
    """Dense panel: each product with each customer for every month both were active.

    ``facts`` is the current fact table, ``stocks`` the cleaned stock table
    (periodo, fecha, product_id, stock_final), ``products`` the cleaned
    master.  A customer whose last month is at or after ``extend_from`` stays
    active to ``extend_to``.  Measures are 0 without a fact (or when NULL);
    stock comes from the fact's month and product, so it is NULL on rows
    without a fact; product attributes are NULL for unknown products.
    ``by_month`` and ``store`` are those of :func:`pair_with_customers`.
    Without ``idle`` customers the panel has only the rows of :func:`pair_with_buyers`,
    which suffice for totals of products and of their attributes.
    """
    lo, hi = month_bounds(facts)
    return panel_from_ranges(facts, stocks, products, active_ranges(facts, "product_id"),
                             active_ranges(facts, "customer_id"), lo, hi, extend_from, extend_to,
                             by_month=by_month, store=store, idle=idle)


def _with_stock(product_months: DataFrame, stocks: DataFrame) -> DataFrame:
    greatest = stocks.groupBy("product_id", "fecha").agg(F.max("stock_final").alias("stock_final"))
    return product_months.join(greatest, ["product_id", "fecha"], "left")


def panel_from_ranges(facts: DataFrame, stocks: DataFrame, products: DataFrame, product_ranges: DataFrame,
                      customer_ranges: DataFrame, lo, hi, extend_from: dt.date | None = dt.date(2019, 9, 1),
                      extend_to: dt.date | None = dt.date(2020, 1, 1), parts: DataFrame | None = None,
                      by_month: bool = False, store: Callable[[DataFrame], DataFrame] | None = None,
                      idle: bool = True) -> DataFrame:
    """The demand panel from given active ranges, optionally only for some ``parts`` of it.

    ``product_ranges`` / ``customer_ranges`` hold (id, first_month,
    last_month); ``lo`` and ``hi`` are the least and greatest fact month.
    ``parts`` is a small table of ``fecha`` and product ``bucket``; only those are
    built, and ``facts`` needs to hold only the facts of their months.
    """
    pm = product_months(facts, lo, hi, product_ranges)
    cm = customer_months(facts, lo, hi, extend_from, extend_to, customer_ranges)
    if parts is not None:
        part = ["fecha", "bucket"]
        pm, facts = (df.withColumn("bucket", product_bucket()).join(F.broadcast(parts), part, "left_semi").drop("bucket")
                     for df in (pm, facts))
        cm = cm.join(F.broadcast(parts), "fecha", "left_semi")
    product_rows = with_attributes(_with_stock(pm, stocks), products)
    panel = (pair_with_customers(product_rows, cm, facts, by_month, store) if idle
             else pair_with_buyers(product_rows, cm, facts))
    return _panel_columns(panel)


def _panel_columns(panel: DataFrame) -> DataFrame:
    """The columns of the demand panel, from rows whose numbers are NULL where ``_fact`` is."""
    return panel.select(
        "product_id", "customer_id", "fecha", F.when(F.col("_fact") == 1, date_to_periodo("fecha")).alias("periodo"),
        F.coalesce("plan_precios_cuidados", F.lit(0)).alias("plan_precios_cuidados"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ["cust_request_qty", "cust_request_tn", "tn"]],
        F.when(F.col("_fact") == 1, F.col("stock_final")).alias("stock_final"),
        *ATTRIBUTES,
    )


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df) else df


def _different_series(facts: DataFrame, of_product: DataFrame, of_customer: DataFrame, tasks: int,
                      store: Callable[[DataFrame], DataFrame], carried: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """A row for each month of each different series, and the customers that share a series.

    ``of_product`` has (product_id, first_month, last_month) and ``of_customer`` (customer_id, _first, _last); a series
    has the months in which both are active.  Customers who never bought a product and are active in the same months
    have equal series of it, so only one of them gets rows.  ``_fact`` is 1 on rows with a fact; on others it is
    NULL, as are the numbers of ``facts``, except that ``carried`` ones keep their latest non-null value.
    """
    first, last = F.greatest("first_month", "_first"), F.least("last_month", "_last")
    lists = max(1, math.ceil(of_customer.count() / CUSTOMERS_PER_LIST))
    in_list = F.pmod(F.xxhash64("customer_id"), F.lit(lists)).cast("int").alias("_list")
    groups = of_customer.groupBy("_first", "_last", in_list).agg(F.array_sort(F.collect_list("customer_id")).alias("_all"))
    buyers = facts.groupBy("product_id", in_list).agg(F.collect_set("customer_id").alias("_buyers"))
    alike = store(of_product.withColumn("_list", F.explode(F.sequence(F.lit(0), F.lit(lists - 1))))
                  .join(buyers, ["product_id", "_list"], "left").join(F.broadcast(groups), "_list").filter(first <= last)
                  .select("product_id", first.alias("fecha"), F.array_except(
                      "_all", F.coalesce("_buyers", F.array().cast("array<bigint>"))).alias("alike"))
                  .filter(F.size("alike") > 0).withColumn("customer_id", F.get("alike", F.lit(0))))

    # A series without facts starts from an empty line in its first month.
    numbers = [c for c in facts.columns if c not in PANEL_KEY]
    lines = (facts.withColumn("_fact", F.lit(1)).unionByName(alike.select(*PANEL_KEY), allowMissingColumns=True)
             .repartition(tasks, *SERIES).groupBy(*PANEL_KEY).agg(*[F.max(c).alias(c) for c in ("_fact", *numbers)])
             .join(_small(of_product), "product_id").join(_small(of_customer), "customer_id"))
    # Each line also stands for the months up to the next one, and a series' first line for those before it.
    series = Window.partitionBy(*SERIES).orderBy("fecha")
    upto = series.rowsBetween(Window.unboundedPreceding, 0)
    spans = lines.select(
        *SERIES, F.col("fecha").alias("_month"), "_fact",
        *[F.last(c, ignorenulls=True).over(upto).alias(c) if c in carried else c for c in numbers],
        F.when(F.lag("fecha").over(series).isNull(), first).otherwise(F.col("fecha")).alias("_from"),
        F.coalesce(F.add_months(F.lead("fecha").over(series), -1), last).alias("_to"))
    months = spans.withColumn("fecha", month_sequence(F.col("_from"), F.col("_to")))

    def since(reached: Column, names):
        return [F.when(reached, F.col(c)).alias(c) for c in names]
    panel = months.select(*PANEL_KEY, *since(F.col("fecha") == F.col("_month"), ["_fact", *[c for c in numbers if c not in carried]]),
                          *since(F.col("fecha") >= F.col("_month"), carried))
    return panel, alike.select(*SERIES, "alike")


def distinct_series(facts: DataFrame, stocks: DataFrame, products: DataFrame, store: Callable[[DataFrame], DataFrame],
                    extend_from: dt.date | None = dt.date(2019, 9, 1),
                    extend_to: dt.date | None = dt.date(2020, 1, 1)) -> tuple[DataFrame, DataFrame]:
    """The demand panel with each different series once, and the customers that share a series.

    Few customers buy a given product, so most of the dense panel are copies of series without a fact.  The panel
    holds one of them, and ``alike`` (product_id, customer_id, alike) lists its customers for
    :func:`for_alike_customers`.  ``store`` keeps these lists, which are read twice.
    """
    lo, hi = month_bounds(facts)
    product_ranges, customer_ranges = active_ranges(facts, "product_id"), active_ranges(facts, "customer_id")
    rows, _ = _panel_size(product_months(facts, lo, hi, product_ranges),
                          customer_months(facts, lo, hi, extend_from, extend_to, customer_ranges))
    stock = stocks.groupBy("product_id", "fecha").agg(F.max("stock_final").alias("stock_final"))
    panel, alike = _different_series(
        facts.select(*PANEL_KEY, *NUMBERS).join(_small(stock), ["product_id", "fecha"], "left"),
        product_ranges.select("product_id", "first_month", "last_month"),
        customer_ranges.select("customer_id", F.col("first_month").alias("_first"),
                               F.least(customer_last_month(extend_from, extend_to), F.lit(hi)).alias("_last")),
        _tasks(facts, rows), store)
    return _panel_columns(with_attributes(panel, products)), alike


def for_alike_customers(rows: DataFrame, alike: DataFrame) -> DataFrame:
    """Rows worked out from :func:`distinct_series`, repeated for each customer that shares the series."""
    customers = F.explode(F.coalesce("alike", F.array("customer_id")))
    return (rows.join(alike, SERIES, "left").withColumn("_customer", customers)
            .select(*[F.col("_customer").alias(c) if c == "customer_id" else c for c in rows.columns]))


def _seen_pairs(facts: DataFrame, hi, carried: list[str]) -> DataFrame:
    """Every pair ever seen, every month from its first fact to ``hi``.

    ``carried`` columns have the pair's latest non-null value, the other numbers are NULL in months without a fact.
    Each fact is repeated up to the month before the pair's next one, so only facts are shuffled.
    """
    series = Window.partitionBy(*SERIES).orderBy("fecha")
    upto = series.rowsBetween(Window.unboundedPreceding, 0)
    last = F.coalesce(F.add_months(F.lead("fecha").over(series), -1), F.lit(hi))
    spans = facts.select(*SERIES, F.col("fecha").alias("_from"), F.greatest("fecha", last).alias("_to"), *[
        F.last(c, ignorenulls=True).over(upto).alias(c) if c in carried else c for c in dict.fromkeys([*NUMBERS, *carried])])
    return spans.withColumn("fecha", month_sequence(F.col("_from"), F.col("_to"))).select(*PANEL_KEY, *[
        c if c in carried else F.when(F.col("fecha") == F.col("_from"), F.col(c)).alias(c)
        for c in spans.columns if c not in (*SERIES, "_from", "_to")])


def complete_full_grid(facts: DataFrame, stocks: DataFrame, products: DataFrame) -> DataFrame:
    """Every pair ever seen, every month from its first fact to the last month.

    Measures are the fact's values (0 when absent or NULL); the price plan and
    stock are carried forward from the latest fact of the pair that has a value.
    Product attributes are the same for all facts of a pair, so they are added last.
    """
    lo, hi = month_bounds(facts)
    base = facts.join(stocks.select("periodo", "product_id", "stock_final"), ["periodo", "product_id"], "left")
    filled = with_attributes(_seen_pairs(base, hi, ["plan_precios_cuidados", "stock_final"]), products)
    return filled.select(
        "product_id", "customer_id", "fecha", "plan_precios_cuidados",
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ["cust_request_qty", "cust_request_tn", "tn"]],
        "stock_final", *ATTRIBUTES,
    )


def complete_started_pairs(facts: DataFrame, stocks: DataFrame, products: DataFrame,
                           store: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Every product with every customer for each month after both had started.

    No end limit; pairs that never traded are included.  The price plan is
    carried forward from the pair's latest non-null fact value (0 before any);
    stock and attributes are joined on (fecha, product_id) and product_id.
    Pairs that never traded differ only in their first month, so those of a product with the
    same first month are completed once.  ``store`` keeps the lists of their customers.
    """
    lo, hi = month_bounds(facts)
    ended = F.lit(hi)
    of_product = facts.groupBy("product_id").agg(F.min("fecha").alias("first_month")).withColumn("last_month", ended)
    of_customer = facts.groupBy("customer_id").agg(F.min("fecha").alias("_first")).withColumn("_last", ended)
    rows, _ = _panel_size(of_product.select(month_sequence(F.col("first_month"), ended).alias("fecha")),
                          of_customer.select(month_sequence(F.col("_first"), ended).alias("fecha")))
    panel, alike = _different_series(facts.select(*PANEL_KEY, *NUMBERS), of_product, of_customer, _tasks(facts, rows), store,
                                     ("plan_precios_cuidados",))
    stock = stocks.groupBy("product_id", "fecha").agg(F.max("stock_final").alias("stock_final"))
    completed = with_attributes(panel.join(_small(stock), ["product_id", "fecha"], "left"), products).select(
        "product_id", "customer_id", "fecha",
        F.coalesce("plan_precios_cuidados", F.lit(0)).alias("plan_precios_cuidados"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ["cust_request_qty", "cust_request_tn", "tn"]],
        "stock_final", *ATTRIBUTES,
    )
    return for_alike_customers(completed, alike)


def product_month_panel(panel: DataFrame) -> DataFrame:
    """Collapse a customer-level panel to one series per product (customer_id = 1).

    Rows are first summed per product, month and attributes, because the greatest text can only be
    found in sorted rows; few are left to sort then.
    """
    measures, texts = ["cust_request_qty", "cust_request_tn", "tn"], ["cat1", "cat2", "cat3", "brand"]
    greatest = [F.max(c).alias(c) for c in ("stock_final", "sku_size")]
    summed = panel.groupBy("product_id", "fecha", *texts).agg(*[F.sum(c).alias(c) for c in measures], *greatest)
    agg = summed.groupBy("product_id", "fecha").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in measures], *greatest, *[F.max(a).alias(a) for a in texts])
    return agg.select("product_id", "fecha", F.lit(1).cast("bigint").alias("customer_id"),
                      "cust_request_qty", "cust_request_tn", "tn", "stock_final", "sku_size",
                      "cat1", "cat2", "cat3", "brand")
