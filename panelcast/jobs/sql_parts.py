"""Reference SQL (DuckDB dialect) for the shared inputs of the jobs.

The jobs' reference queries are written against the raw tables registered as
views under their table names.  They restate each rule independently of the
Spark plans (row_number instead of struct max, range joins instead of
exploded sequences) and serve as test oracles.  The fragments below are the
common table expressions every reference query starts from.  NaN is detected
as "neither finite nor infinite", which holds for every NaN bit pattern.
"""

VALID_SELL_IN = r"""
valid AS (
  SELECT trim(periodo) AS periodo,
         CAST(strptime(trim(periodo), '%Y%m') AS DATE) AS fecha,
         customer_id, product_id, plan_precios_cuidados,
         CASE WHEN NOT isfinite(cust_request_qty) AND NOT isinf(cust_request_qty) THEN NULL ELSE cust_request_qty END AS cust_request_qty,
         CASE WHEN NOT isfinite(cust_request_tn) AND NOT isinf(cust_request_tn) THEN NULL ELSE cust_request_tn END AS cust_request_tn,
         CASE WHEN NOT isfinite(tn) AND NOT isinf(tn) THEN NULL ELSE tn END AS tn,
         CAST(load_ts AS TIMESTAMP) AS load_ts
  FROM sell_in
  WHERE regexp_full_match(trim(periodo), '[0-9]{4}(0[1-9]|1[0-2])')
    AND customer_id IS NOT NULL AND product_id IS NOT NULL
)"""

FACTS = VALID_SELL_IN + r""",
facts AS (
  SELECT periodo, fecha, customer_id, product_id, plan_precios_cuidados,
         cust_request_qty, cust_request_tn, tn, load_ts
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY periodo, customer_id, product_id
      ORDER BY load_ts DESC NULLS LAST, tn DESC NULLS LAST, cust_request_tn DESC NULLS LAST,
               cust_request_qty DESC NULLS LAST, plan_precios_cuidados DESC NULLS LAST) AS rn
    FROM valid)
  WHERE rn = 1
)"""

CLEAN_PRODUCTS = r"""
cprod AS (
  SELECT product_id, cat1, cat2, cat3, brand,
         CASE WHEN regexp_full_match(trim(sku_size), '[0-9]+')
              THEN TRY_CAST(trim(sku_size) AS INTEGER) END AS sku_size
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY product_id
      ORDER BY cat1 ASC NULLS LAST, cat2 ASC NULLS LAST, cat3 ASC NULLS LAST,
               brand ASC NULLS LAST, sku_size ASC NULLS LAST) AS rn
    FROM products)
  WHERE rn = 1
)"""

CLEAN_STOCKS = r"""
cstock AS (
  SELECT trim(periodo) AS periodo, CAST(strptime(trim(periodo), '%Y%m') AS DATE) AS fecha, product_id,
         max(CASE WHEN NOT isfinite(stock_final) AND NOT isinf(stock_final) THEN NULL ELSE stock_final END) AS stock_final
  FROM stocks
  WHERE regexp_full_match(trim(periodo), '[0-9]{4}(0[1-9]|1[0-2])')
  GROUP BY trim(periodo), product_id
)"""

PANEL = FACTS + "," + CLEAN_PRODUCTS + "," + CLEAN_STOCKS + r""",
bounds AS (SELECT min(fecha) AS lo, max(fecha) AS hi FROM facts),
crange AS (
  SELECT customer_id, min(fecha) AS f,
         CASE WHEN max(fecha) >= DATE '2019-09-01' THEN greatest(max(fecha), DATE '2020-01-01')
              ELSE max(fecha) END AS l
  FROM facts GROUP BY customer_id),
prange AS (SELECT product_id, min(fecha) AS f, max(fecha) AS l FROM facts GROUP BY product_id),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS fecha FROM bounds),
grid AS (
  SELECT p.product_id, c.customer_id, m.fecha
  FROM months m
  JOIN prange p ON m.fecha BETWEEN p.f AND p.l
  JOIN crange c ON m.fecha BETWEEN c.f AND c.l),
panel AS (
  SELECT g.product_id, g.customer_id, g.fecha, f.periodo,
         coalesce(f.plan_precios_cuidados, 0) AS plan_precios_cuidados,
         coalesce(f.cust_request_qty, 0.0) AS cust_request_qty,
         coalesce(f.cust_request_tn, 0.0) AS cust_request_tn,
         coalesce(f.tn, 0.0) AS tn,
         s.stock_final, pr.cat1, pr.cat2, pr.cat3, pr.brand, pr.sku_size
  FROM grid g
  LEFT JOIN facts f ON f.product_id = g.product_id AND f.customer_id = g.customer_id AND f.fecha = g.fecha
  LEFT JOIN cstock s ON s.periodo = f.periodo AND s.product_id = f.product_id
  LEFT JOIN cprod pr ON pr.product_id = g.product_id)"""

PRODUCT_PANEL = PANEL + r""",
ppanel AS (
  SELECT product_id, fecha, CAST(1 AS BIGINT) AS customer_id,
         coalesce(sum(cust_request_qty), 0.0) AS cust_request_qty,
         coalesce(sum(cust_request_tn), 0.0) AS cust_request_tn,
         coalesce(sum(tn), 0.0) AS tn,
         max(stock_final) AS stock_final, max(sku_size) AS sku_size,
         max(cat1) AS cat1, max(cat2) AS cat2, max(cat3) AS cat3, max(brand) AS brand
  FROM panel GROUP BY product_id, fecha)"""

FORECASTS = r"""
fc AS (
  SELECT DISTINCT run_id, periodo, product_id, customer_id,
         CASE WHEN NOT isfinite(prediction) AND NOT isinf(prediction) THEN NULL ELSE prediction END AS prediction
  FROM model_forecasts),
flist AS (SELECT DISTINCT product_id FROM forecast_list)"""


def with_ctes(*parts: str, final: str) -> str:
    """Assemble a reference query from CTE fragments and a final SELECT."""
    return "WITH " + ",".join(p.strip() for p in parts) + "\n" + final
