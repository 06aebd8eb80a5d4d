"""Validation of the sell-in feed and the keyed current-fact table.

The feed is append-only and dirty: month labels with blanks or in ``yyyy-MM``
form, NaN measures, exact repeats and restated facts delivered later.  The
current fact table keeps one row per (periodo, customer_id, product_id): the
latest delivery wins.  The winner is chosen by ``max`` over a struct of the
ordering columns, an associative and commutative reduction, so merging any
subset of already-merged rows again, in any order, gives the same table.  That
property is what makes the batch upsert, the streaming upsert and the
incremental panel refresh idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions import is_valid_periodo, nan_to_null, periodo_to_date

FACT_KEY = ["periodo", "customer_id", "product_id"]
FACT_COLUMNS = ["periodo", "fecha", "customer_id", "product_id", "plan_precios_cuidados",
                "cust_request_qty", "cust_request_tn", "tn", "load_ts"]
MEASURES = ["cust_request_qty", "cust_request_tn", "tn"]


def _reason(raw: DataFrame) -> Column:
    trimmed = F.trim(F.col("periodo"))
    checks = [
        F.when(~is_valid_periodo(trimmed) | F.col("periodo").isNull(), F.lit("invalid periodo")),
        F.when(F.col("customer_id").isNull(), F.lit("null customer_id")),
        F.when(F.col("product_id").isNull(), F.lit("null product_id")),
    ]
    return F.concat_ws("; ", *checks)


def validate_sell_in(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw sell-in rows into typed valid rows and quarantined rows.

    Valid rows: trimmed periodo is ``yyyyMM`` with month 01..12 and both ids
    are present.  NaN measures become NULL; everything else is copied,
    including negative tons and products unknown to the master.  Quarantined
    rows keep every raw column plus ``reason``.  Every input row lands in
    exactly one of the two outputs.
    """
    tagged = raw.withColumn("_reason", _reason(raw))
    valid = (
        tagged.filter(F.col("_reason") == "")
        .select(
            F.trim("periodo").alias("periodo"),
            periodo_to_date(F.trim("periodo")).alias("fecha"),
            "customer_id", "product_id", "plan_precios_cuidados",
            *[nan_to_null(c).alias(c) for c in MEASURES],
            F.col("load_ts").cast("timestamp").alias("load_ts"),
        )
    )
    quarantine = tagged.filter(F.col("_reason") != "").withColumnRenamed("_reason", "reason")
    return valid, quarantine


def winner_struct() -> Column:
    """Ordering used to pick the current fact: latest load, then greatest measures.

    ``max`` over a struct compares field by field with NULL lowest, which is
    exactly the tie rule; the last fields carry the rest of the row.
    """
    return F.struct(
        F.col("load_ts").alias("load_ts"),
        F.col("tn").alias("tn"),
        F.col("cust_request_tn").alias("cust_request_tn"),
        F.col("cust_request_qty").alias("cust_request_qty"),
        F.col("plan_precios_cuidados").alias("plan_precios_cuidados"),
        F.col("fecha").alias("fecha"),
    )


def merge_facts(valid: DataFrame) -> DataFrame:
    """Reduce valid deliveries to the current fact table (one row per key).

    Deliveries are dealt out by month and product, which holds a few rows per
    customer, so no task is hot.  A table stored from the result has the
    customers of a product and month side by side: totals over them combine
    where they are read.
    """
    merged = valid.repartition("periodo", "product_id").groupBy(*FACT_KEY).agg(F.max(winner_struct()).alias("w"))
    return merged.select(
        "periodo", F.col("w.fecha").alias("fecha"), "customer_id", "product_id",
        F.col("w.plan_precios_cuidados").alias("plan_precios_cuidados"),
        F.col("w.cust_request_qty").alias("cust_request_qty"),
        F.col("w.cust_request_tn").alias("cust_request_tn"),
        F.col("w.tn").alias("tn"),
        F.col("w.load_ts").alias("load_ts"),
    )


def current_facts(raw_sell_in: DataFrame) -> DataFrame:
    """Validated and merged current facts straight from the raw feed."""
    valid, _ = validate_sell_in(raw_sell_in)
    return merge_facts(valid)


def clean_products(products: DataFrame) -> DataFrame:
    """One row per product without the description, pack size as an integer.

    Among several rows of a product the one with the smallest
    (cat1, cat2, cat3, brand, sku_size) wins, text compared by code point
    (Spark compares UTF-8 bytes, which orders the same way) with NULL last.
    """
    fields = ["cat1", "cat2", "cat3", "brand", "sku_size"]
    order = []
    for f in fields:
        order += [F.col(f).isNull().alias(f"{f}_null"), F.col(f).alias(f)]
    best = products.groupBy("product_id").agg(F.min(F.struct(*order)).alias("b"))
    size_text = F.trim(F.col("b.sku_size"))
    return best.select(
        "product_id",
        *[F.col(f"b.{f}").alias(f) for f in ["cat1", "cat2", "cat3", "brand"]],
        F.when(size_text.rlike(r"^[0-9]+\z"), F.expr("try_cast(trim(b.sku_size) AS INT)"))
        .alias("sku_size"),
    )


def clean_stocks(stocks: DataFrame) -> DataFrame:
    """One stock value per (periodo, product): the greatest non-null snapshot."""
    trimmed = F.trim(F.col("periodo"))
    return (
        stocks.filter(is_valid_periodo(trimmed))
        .select(trimmed.alias("periodo"), "product_id", nan_to_null("stock_final").alias("stock_final"))
        .groupBy("periodo", "product_id")
        .agg(F.max("stock_final").alias("stock_final"))
        .select("periodo", periodo_to_date("periodo").alias("fecha"), "product_id", "stock_final")
    )
