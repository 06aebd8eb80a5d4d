"""Inputs shared by the jobs: the cleaned tables and the demand panel of a root folder.

Each job is a function ``(spark, root) -> DataFrame`` where ``root`` is the
folder holding the raw tables.  Jobs build their inputs lazily from the raw
tables, so one job is one Spark plan from the Parquet scans to its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import panel as panel_ops
from panelcast.session import fresh_dir
from panelcast.sources import facts as facts_src
from panelcast.sources.tables import read_table, write_parquet


def facts(spark: SparkSession, root: str) -> DataFrame:
    """Current fact table (validated, merged) of the raw sell-in feed."""
    return facts_src.current_facts(read_table(spark, root, "sell_in"))


def products(spark: SparkSession, root: str) -> DataFrame:
    return facts_src.clean_products(read_table(spark, root, "products"))


def stocks(spark: SparkSession, root: str) -> DataFrame:
    return facts_src.clean_stocks(read_table(spark, root, "stocks"))


def forecast_list(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ids of the products whose totals are forecast."""
    return read_table(spark, root, "forecast_list").select("product_id").distinct()


def stored_facts(spark: SparkSession, root: str) -> DataFrame:
    return stored(facts(spark, root), "facts")


def demand_panel(spark: SparkSession, root: str, by_month: bool = False, current: DataFrame | None = None) -> DataFrame:
    """The dense demand panel of the root folder's raw tables.

    The completion reads the current facts several times (month bounds, product
    and customer ranges, the facts of each product and month), so the validated and
    merged fact table is written once and read back instead of re-scanning
    and re-merging the raw feed each time.  The facts by product and month are
    written too: readers of the panel start from them.  A job that also needs the
    facts can pass the stored table as ``current``.
    """
    current = stored_facts(spark, root) if current is None else current
    return panel_ops.build_demand_panel(current, stocks(spark, root), products(spark, root), by_month=by_month,
                                        store=lambda lines: stored(lines, "panel_lines"))


def distinct_series(spark: SparkSession, root: str, current: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The demand panel with equal series of a product once, and the customers that share them.

    Features that depend on the series and on the product, but not on the customer's id, are worked out on these
    rows and then given to all customers by :func:`panelcast.operators.panel.for_alike_customers`.
    """
    current = stored_facts(spark, root) if current is None else current
    return panel_ops.distinct_series(current, stocks(spark, root), products(spark, root),
                                     lambda lists: stored(lists, "alike_customers"))


def distinct_series_and_months(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What :func:`distinct_series` returns, and the months of the panel."""
    current = stored_facts(spark, root)
    return *distinct_series(spark, root, current), stored(panel_ops.panel_months(current), "panel_months")


def months(spark: SparkSession, root: str) -> DataFrame:
    """The months of the demand panel, without building it."""
    return panel_ops.panel_months(stored_facts(spark, root))


def panel_and_months(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The demand panel and its months, which come from the facts and not from the dense rows."""
    current = stored_facts(spark, root)
    return demand_panel(spark, root, current=current), stored(panel_ops.panel_months(current), "panel_months")


def product_totals(spark: SparkSession, root: str) -> DataFrame:
    """The demand panel summed over customers, for totals of products and of their attributes."""
    return panel_ops.build_product_totals(stored_facts(spark, root), stocks(spark, root), products(spark, root))


def product_panel(spark: SparkSession, root: str) -> DataFrame:
    """The panel collapsed to one series per product."""
    return panel_ops.product_month_panel(product_totals(spark, root))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new folder under the shared output root and read it back.

    Jobs that scan an expensive intermediate several times (the panel feeding
    many totals and joins) store it once; that also cuts the lineage, so a
    lost executor re-reads the table instead of recomputing the completion.
    """
    path = fresh_dir(df.sparkSession, name)
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def stored_panel(spark: SparkSession, root: str) -> DataFrame:
    """The dense demand panel for jobs that read it several times.

    What is stored are its facts by product and month.  Pairing them with the customers again costs each reader
    less than reading the dense rows, which are many times the facts, and keeps each product in one task.
    """
    return demand_panel(spark, root)


def stored_product_panel(spark: SparkSession, root: str) -> DataFrame:
    return stored(product_panel(spark, root), "product_panel")
