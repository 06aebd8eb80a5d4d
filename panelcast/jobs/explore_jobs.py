"""Exploration queries over the current facts and the product master.

These are the tables behind the project's exploration charts: top sellers,
totals and row counts by dimension, a brand by pack-size matrix, stocked but
unsold products, correlations, a histogram and a column profile.  Each is a
grouped aggregation with partial aggregation before its shuffle; the
reported top-k lists are bounded sorted takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.jobs import common
from panelcast.jobs.sql_parts import CLEAN_PRODUCTS, CLEAN_STOCKS, FACTS, with_ctes
from panelcast.operators.category import join_small
from panelcast.sources.tables import read_table

MEASURES = ["plan_precios_cuidados", "cust_request_qty", "cust_request_tn", "tn"]


def top_by_total(facts: DataFrame, key: str, k: int, dimension: str) -> DataFrame:
    totals = facts.groupBy(key).agg(F.coalesce(F.sum("tn"), F.lit(0.0)).alias("total_tn"))
    w = Window.partitionBy(F.lit(1)).orderBy(F.desc("total_tn"), F.asc(key))
    top = totals.orderBy(F.desc("total_tn"), F.asc(key)).limit(k)
    return top.select(F.lit(dimension).alias("dimension"), F.row_number().over(w).cast("int").alias("rank"),
                      F.col(key).alias("id"), "total_tn")


def top_products_customers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten products and the ten customers with the most tn over the whole history."""
    f = common.facts(spark, root)
    return top_by_total(f, "product_id", k, "product").unionByName(top_by_total(f, "customer_id", k, "customer"))


TOP_PRODUCTS_CUSTOMERS_SQL = with_ctes(FACTS, final="""
SELECT dimension, CAST(rank AS INTEGER) AS rank, id, total_tn FROM (
  SELECT 'product' AS dimension, product_id AS id, coalesce(sum(tn), 0.0) AS total_tn,
         row_number() OVER (ORDER BY coalesce(sum(tn), 0.0) DESC, product_id) AS rank
  FROM facts GROUP BY product_id
  UNION ALL
  SELECT 'customer', customer_id, coalesce(sum(tn), 0.0),
         row_number() OVER (ORDER BY coalesce(sum(tn), 0.0) DESC, customer_id)
  FROM facts GROUP BY customer_id)
WHERE rank <= 10""")


def _facts_with_products(spark: SparkSession, root: str) -> DataFrame:
    f = common.facts(spark, root)
    return join_small(f, common.products(spark, root), "product_id", "inner")


def sums_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Total tn of facts of known products by month, by brand and by pack size."""
    j = _facts_with_products(spark, root)
    parts = []
    for dim, expr in [("periodo", F.col("periodo")), ("brand", F.col("brand")),
                      ("sku_size", F.col("sku_size").cast("string"))]:
        parts.append(j.groupBy(expr.alias("value")).agg(F.coalesce(F.sum("tn"), F.lit(0.0)).alias("total_tn"))
                      .select(F.lit(dim).alias("dimension"), "value", "total_tn"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


SUMS_BY_DIMENSION_SQL = with_ctes(FACTS, CLEAN_PRODUCTS, """
j AS (SELECT f.*, p.brand, p.sku_size FROM facts f JOIN cprod p USING (product_id))""", final="""
SELECT 'periodo' AS dimension, periodo AS value, coalesce(sum(tn), 0.0) AS total_tn FROM j GROUP BY periodo
UNION ALL SELECT 'brand', brand, coalesce(sum(tn), 0.0) FROM j GROUP BY brand
UNION ALL SELECT 'sku_size', CAST(sku_size AS VARCHAR), coalesce(sum(tn), 0.0) FROM j GROUP BY sku_size""")


def frequency_tables(spark: SparkSession, root: str) -> DataFrame:
    """Number of facts per brand (known products) and per month (all facts)."""
    f = common.facts(spark, root)
    by_brand = (join_small(f, common.products(spark, root), "product_id", "inner")
                .groupBy(F.col("brand").alias("value")).agg(F.count("*").alias("n_rows")))
    by_month = f.groupBy(F.col("periodo").alias("value")).agg(F.count("*").alias("n_rows"))
    return (by_brand.select(F.lit("brand").alias("dimension"), "value", "n_rows")
            .unionByName(by_month.select(F.lit("periodo").alias("dimension"), "value", "n_rows")))


FREQUENCY_TABLES_SQL = with_ctes(FACTS, CLEAN_PRODUCTS, final="""
SELECT 'brand' AS dimension, p.brand AS value, count(*) AS n_rows FROM facts f JOIN cprod p USING (product_id)
GROUP BY p.brand
UNION ALL SELECT 'periodo', periodo, count(*) FROM facts GROUP BY periodo""")


def brand_size_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Total tn per (brand, pack size) over all seen brands and sizes, 0 where none sold."""
    j = _facts_with_products(spark, root)
    cells = (j.filter(F.col("brand").isNotNull() & F.col("sku_size").isNotNull())
              .groupBy("brand", "sku_size").agg(F.sum("tn").alias("_s")))
    brands = j.filter(F.col("brand").isNotNull()).select("brand").distinct()
    sizes = j.filter(F.col("sku_size").isNotNull()).select("sku_size").distinct()
    # The report is every seen brand with every seen size, sold together or not.
    grid = brands.select("brand").crossJoin(sizes)
    return (grid.join(cells, ["brand", "sku_size"], "left")
                .select("brand", "sku_size", F.coalesce("_s", F.lit(0.0)).alias("total_tn")))


BRAND_SIZE_MATRIX_SQL = with_ctes(FACTS, CLEAN_PRODUCTS, """
j AS (SELECT f.*, p.brand, p.sku_size FROM facts f JOIN cprod p USING (product_id)),
c AS (SELECT brand, sku_size, sum(tn) AS s FROM j WHERE brand IS NOT NULL AND sku_size IS NOT NULL GROUP BY ALL)""",
                                  final="""
SELECT b.brand, z.sku_size, coalesce(c.s, 0.0) AS total_tn
FROM (SELECT DISTINCT brand FROM j WHERE brand IS NOT NULL) b
CROSS JOIN (SELECT DISTINCT sku_size FROM j WHERE sku_size IS NOT NULL) z
LEFT JOIN c ON c.brand = b.brand AND c.sku_size = z.sku_size""")


def stocked_never_sold(spark: SparkSession, root: str) -> DataFrame:
    """Products with stock snapshots, no fact at all, and a row in the product master."""
    stocked = common.stocks(spark, root).select("product_id").distinct()
    sold = common.facts(spark, root).select("product_id").distinct()
    unsold = stocked.join(sold, "product_id", "left_anti")
    return common.products(spark, root).join(unsold, "product_id", "left_semi").select(
        "product_id", "cat1", "cat2", "cat3", "brand", "sku_size")


STOCKED_NEVER_SOLD_SQL = with_ctes(FACTS, CLEAN_PRODUCTS, CLEAN_STOCKS, final="""
SELECT product_id, cat1, cat2, cat3, brand, sku_size FROM cprod
WHERE product_id IN (SELECT product_id FROM cstock) AND product_id NOT IN (SELECT product_id FROM facts)""")


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of fact measures, over rows where both are present.

    All pairs are sums of a single aggregation job (count, sums, sums of
    squares and cross products per pair), computed with partial aggregation.
    """
    f = common.facts(spark, root).select(*[F.col(c).cast("double").alias(c) for c in MEASURES])
    aggs = []
    for i, a in enumerate(MEASURES):
        for b in MEASURES[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
            aggs += [F.count(x).alias(f"{a}|{b}|n"), F.covar_pop(x, y).alias(f"{a}|{b}|c"),
                     F.var_pop(x).alias(f"{a}|{b}|vx"), F.var_pop(y).alias(f"{a}|{b}|vy")]
    row = f.agg(*aggs)
    cols = []
    for a in MEASURES:
        for b in MEASURES:
            p, q = (a, b) if MEASURES.index(a) <= MEASURES.index(b) else (b, a)
            n, c = F.col(f"`{p}|{q}|n`"), F.col(f"`{p}|{q}|c`")
            vx, vy = F.col(f"`{p}|{q}|vx`"), F.col(f"`{p}|{q}|vy`")
            corr = F.when((n >= 2) & (vx > 0) & (vy > 0), F.try_divide(c, F.sqrt(vx * vy)))
            cols.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), corr.alias("corr")))
    return row.select(F.inline(F.array(*cols)))


def _corr_sql() -> str:
    parts = []
    for a in MEASURES:
        for b in MEASURES:
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN count(*) >= 2 AND var_pop({a}) > 0 AND "
                         f"var_pop({b}) > 0 THEN corr({a}, {b}) END AS corr FROM facts "
                         f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL")
    return with_ctes(FACTS, final="\nUNION ALL ".join(parts))


CORRELATION_MATRIX_SQL = _corr_sql()


def tn_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Counts of non-null fact tn in 30 equal-width bins between its least and greatest value."""
    f = common.facts(spark, root).filter(F.col("tn").isNotNull())
    bounds = f.agg(F.min("tn").alias("lo"), F.max("tn").alias("hi")).first()
    spark_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if bounds["lo"] is None:
        return spark_bins.select("bin", F.lit(None).cast("double").alias("lower"),
                                 F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("n"))
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    width = (hi - lo) / bins
    idx = F.lit(0) if hi == lo else F.least(F.floor((F.col("tn") - F.lit(lo)) / F.lit(width)).cast("int"),
                                            F.lit(bins - 1))
    counts = f.groupBy(idx.alias("bin")).agg(F.count("*").alias("n"))
    return (spark_bins.join(counts, "bin", "left")
                      .select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                              (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
                              F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


TN_HISTOGRAM_SQL = with_ctes(FACTS, """
b AS (SELECT min(tn) AS lo, max(tn) AS hi FROM facts WHERE tn IS NOT NULL),
c AS (SELECT CASE WHEN hi = lo THEN 0 ELSE least(CAST(floor((tn - lo) / ((hi - lo) / 30)) AS INTEGER), 29) END AS bin,
             count(*) AS n FROM facts, b WHERE tn IS NOT NULL GROUP BY 1)""", final="""
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * (hi - lo) / 30 AS lower, lo + (g.bin + 1) * (hi - lo) / 30 AS upper,
  coalesce(c.n, 0) AS n
FROM b, (SELECT unnest(range(30)) AS bin) g LEFT JOIN c ON c.bin = g.bin""")


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per column of the raw feed: non-null and null counts (NaN as null), mean, std, min, max."""
    raw = read_table(spark, root, "sell_in")
    aggs, cols = [], []
    for fld in raw.schema.fields:
        c = F.col(fld.name)
        numeric = isinstance(fld.dataType, T.NumericType)
        v = F.when(~F.isnan(c), c) if isinstance(fld.dataType, (T.DoubleType, T.FloatType)) else c
        aggs.append(F.count(v).alias(f"{fld.name}|n"))
        if numeric:
            d = v.cast("double")
            aggs += [F.avg(d).alias(f"{fld.name}|mean"), F.stddev_samp(d).alias(f"{fld.name}|std"),
                     F.min(d).alias(f"{fld.name}|min"), F.max(d).alias(f"{fld.name}|max")]
        cols.append((fld.name, numeric))
    aggs.append(F.count("*").alias("|rows"))
    row = raw.agg(*aggs)
    none = F.lit(None).cast("double")
    structs = [F.struct(F.lit(name).alias("column_name"), F.col(f"`{name}|n`").alias("n_non_null"),
                        (F.col("`|rows`") - F.col(f"`{name}|n`")).alias("n_null"),
                        *[(F.col(f"`{name}|{s}`") if numeric else none).alias(s) for s in ["mean", "std", "min", "max"]])
               for name, numeric in cols]
    return row.select(F.inline(F.array(*structs)))


def _profile_sql() -> str:
    parts = []
    for c in ["periodo", "customer_id", "product_id", "plan_precios_cuidados", "cust_request_qty",
              "cust_request_tn", "tn", "load_ts"]:
        nan_null = c in ("cust_request_qty", "cust_request_tn", "tn")
        v = f"CASE WHEN NOT isfinite({c}) AND NOT isinf({c}) THEN NULL ELSE {c} END" if nan_null else c
        numeric = c not in ("periodo", "load_ts")
        stats = (f"avg(CAST({v} AS DOUBLE)), stddev_samp(CAST({v} AS DOUBLE)), min(CAST({v} AS DOUBLE)), "
                 f"max(CAST({v} AS DOUBLE))") if numeric else "NULL, NULL, NULL, NULL"
        parts.append(f"SELECT '{c}' AS column_name, count({v}) AS n_non_null, count(*) - count({v}) AS n_null, "
                     f"{stats} FROM sell_in")
    body = "\nUNION ALL ".join(parts)
    return f"SELECT column_name, n_non_null, n_null, mean, std, min, max FROM (\n{body}\n) AS t(column_name, n_non_null, n_null, mean, std, min, max)"


COLUMN_PROFILE_SQL = _profile_sql()
