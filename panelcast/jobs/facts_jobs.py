"""Jobs over the fact feed and the dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.jobs import common
from panelcast.jobs.sql_parts import CLEAN_PRODUCTS, CLEAN_STOCKS, FACTS, VALID_SELL_IN, with_ctes
from panelcast.operators import panel as panel_ops
from panelcast.operators.revisions import revision_history
from panelcast.session import fresh_dir
from panelcast.sources import fact_store
from panelcast.sources import facts as facts_src
from panelcast.sources.tables import read_table, write_parquet


def ingest_sell_in_to(spark: SparkSession, raw: DataFrame, out_dir: str) -> tuple[str, str]:
    """Validate raw rows; write valid rows by month and quarantined rows with a reason.

    Returns the paths of the typed fact store and of the quarantine.  Both
    folders are new: an ingest never replaces earlier output.
    """
    valid, quarantine = facts_src.validate_sell_in(raw)
    valid_path, quarantine_path = f"{out_dir}/facts", f"{out_dir}/quarantine"
    write_parquet(valid, valid_path, partition_by=["fecha"])
    write_parquet(quarantine, quarantine_path)
    return valid_path, quarantine_path


def ingest_sell_in(spark: SparkSession, root: str) -> DataFrame:
    """Typed valid sell-in lines, appended to a month-partitioned fact store.

    Reads the feed with its fixed schema, quarantines invalid lines with a
    reason and returns the stored valid lines (repeats kept).
    """
    out = fresh_dir(spark, "ingest_sell_in")
    valid_path, _ = ingest_sell_in_to(spark, read_table(spark, root, "sell_in"), out)
    return spark.read.parquet(valid_path).select(*facts_src.FACT_COLUMNS)


INGEST_SELL_IN_SQL = with_ctes(VALID_SELL_IN, final="SELECT * FROM valid")


def upsert_sell_in_facts(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the feed into the stored fact table ``table`` (a new one by default) and return the table.

    It has one row per month, customer and product, and the latest delivery wins.
    """
    table = table or fresh_dir(spark, "fact_table")
    fact_store.upsert(spark, table, facts_src.validate_sell_in(read_table(spark, root, "sell_in"))[0])
    return fact_store.current_facts(spark, table)


UPSERT_SELL_IN_FACTS_SQL = with_ctes(FACTS, final="SELECT * FROM facts")


def feed_revision_history(spark: SparkSession, root: str) -> DataFrame:
    """Known facts and total tons of each sale month at the end of each delivery month, and what changed."""
    return revision_history(facts_src.validate_sell_in(read_table(spark, root, "sell_in"))[0]).select(
        "as_of", "fecha", "n_facts", "total_tn", "n_new", "n_corrected")


FEED_REVISION_HISTORY_SQL = with_ctes(VALID_SELL_IN, """
times AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(load_ts)), date_trunc('month', max(load_ts)),
                                             INTERVAL 1 MONTH)) AS DATE) AS as_of FROM valid),
known AS (
  SELECT as_of, fecha, customer_id, product_id, tn FROM (
    SELECT t.as_of, v.*, row_number() OVER (
      PARTITION BY t.as_of, periodo, customer_id, product_id
      ORDER BY load_ts DESC, tn DESC NULLS LAST, cust_request_tn DESC NULLS LAST,
               cust_request_qty DESC NULLS LAST, plan_precios_cuidados DESC NULLS LAST) AS rn
    FROM times t JOIN valid v ON v.load_ts < t.as_of + INTERVAL 1 MONTH)
  WHERE rn = 1)""", final="""
SELECT k.as_of, k.fecha, count(*) AS n_facts, sum(coalesce(k.tn, 0)) AS total_tn,
       count(*) FILTER (WHERE b.fecha IS NULL) AS n_new,
       count(*) FILTER (WHERE b.fecha IS NOT NULL AND k.tn IS DISTINCT FROM b.tn) AS n_corrected
FROM known k LEFT JOIN known b ON b.as_of + INTERVAL 1 MONTH = k.as_of AND b.fecha = k.fecha
  AND b.customer_id = k.customer_id AND b.product_id = k.product_id
GROUP BY k.as_of, k.fecha""")


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    """One row per product, no description, pack size as an integer."""
    return common.products(spark, root)


CLEAN_PRODUCTS_SQL = with_ctes(CLEAN_PRODUCTS, final="SELECT * FROM cprod")


def clean_stocks(spark: SparkSession, root: str) -> DataFrame:
    """One stock value per month and product."""
    return common.stocks(spark, root).select("periodo", "fecha", "product_id", "stock_final")


CLEAN_STOCKS_SQL = with_ctes(CLEAN_STOCKS, final="SELECT periodo, fecha, product_id, stock_final FROM cstock")


def sales_with_products(spark: SparkSession, root: str) -> DataFrame:
    """Current facts of known products with the product's categories, brand and size."""
    f = common.facts(spark, root)
    p = common.products(spark, root)
    return f.join(p, "product_id", "inner").select(
        "periodo", "customer_id", "product_id", "tn", "cust_request_qty",
        "cat1", "cat2", "cat3", "brand", "sku_size")


SALES_WITH_PRODUCTS_SQL = with_ctes(FACTS, CLEAN_PRODUCTS, final="""
SELECT f.periodo, f.customer_id, f.product_id, f.tn, f.cust_request_qty,
       p.cat1, p.cat2, p.cat3, p.brand, p.sku_size
FROM facts f JOIN cprod p USING (product_id)""")


def entity_active_ranges(spark: SparkSession, root: str) -> DataFrame:
    """First and last fact month and month count per customer and per product."""
    f = common.facts(spark, root)
    cust = panel_ops.active_ranges(f, "customer_id").select(
        F.lit("customer").alias("kind"), F.col("customer_id").alias("id"), "first_month", "last_month", "n_months")
    prod = panel_ops.active_ranges(f, "product_id").select(
        F.lit("product").alias("kind"), F.col("product_id").alias("id"), "first_month", "last_month", "n_months")
    return cust.unionByName(prod)


ENTITY_ACTIVE_RANGES_SQL = with_ctes(FACTS, final="""
SELECT 'customer' AS kind, customer_id AS id, min(fecha) AS first_month, max(fecha) AS last_month,
       count(DISTINCT fecha) AS n_months FROM facts GROUP BY customer_id
UNION ALL
SELECT 'product', product_id, min(fecha), max(fecha), count(DISTINCT fecha) FROM facts GROUP BY product_id""")


def stream_sell_in_facts(spark: SparkSession, root: str) -> DataFrame:
    """Current fact table maintained by the streaming upsert of the sell-in feed.

    The feed table is read as a file stream (available-now trigger) into a
    new table folder with its own checkpoint; the result is the table the
    stream keeps, which equals the batch merge of the whole feed.
    """
    from panelcast.streaming import fact_stream
    base = fresh_dir(spark, "stream_sell_in_facts")
    table_dir, checkpoint = f"{base}/table", f"{base}/checkpoint"
    q = fact_stream.start_fact_stream(spark, f"{root.rstrip('/')}/sell_in.parquet", table_dir, checkpoint)
    q.awaitTermination()
    return fact_stream.current_table(spark, table_dir)


STREAM_SELL_IN_FACTS_SQL = UPSERT_SELL_IN_FACTS_SQL
