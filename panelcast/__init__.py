"""panelcast: monthly demand panels and forecast evaluation on Spark.

The library turns a raw sell-in feed (tons sold per customer, product and
month), stock snapshots and a product master into a dense monthly panel,
derives per-series window features, cross-series totals, scalers and shifted
targets, fits Spark ML regressors and scores forecasts with a product-level
weighted absolute error.

Every operator is a function from DataFrames to a DataFrame built from
Catalyst expressions, windows, joins and Spark ML stages, so that one
definition runs unchanged from a laptop sample to a cluster.
"""

__version__ = "0.1.0"
