"""Training frames and Spark ML fitting for the demand forecasts.

The training frame is the panel with its window features, calendar features,
the two-months-ahead target, time roles and decay weights, built in one plan
and stored once, because every model (and every fold) reads it again.  Model
inputs go through a ``VectorAssembler`` after NULL, NaN and infinite feature
values are replaced by 0; rows without a label are dropped before fitting.
Boosted trees use Spark ML's ``GBTRegressor`` with a row weight and a
validation indicator for early stopping; the linear baseline is
``LinearRegression`` with an L2 penalty.
"""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions import finite_or_zero
from panelcast.operators import calendar
from panelcast.operators import splits as SP
from panelcast.operators import windows as W

KEY = ["product_id", "customer_id", "fecha"]
LAG_SPEC = [("tn", [1, 2, 3, 6, 12]), ("cust_request_tn", [1, 12]), ("stock_final", [1])]
ROLL_SPEC = [(s, n) for n in (3, 6, 12) for s in ("mean", "std", "min", "max", "median")]
DATE_FEATURES = ["year", "mes", "quarter", "days_in_month", "date_id", "date_sin", "date_cos"]


def lag_names() -> list[str]:
    return [f"{c}_lag_{k}" for c, ks in LAG_SPEC for k in ks]


def roll_names() -> list[str]:
    return [f"tn_rolling_{s}_{n}" for s, n in ROLL_SPEC]


def feature_names() -> list[str]:
    return ["tn", "cust_request_tn", "stock_final", *lag_names(), *roll_names(), *DATE_FEATURES]


def training_frame(panel: DataFrame, test_month: dt.date = dt.date(2019, 10, 1), gap: int = 1,
                   decay: float = 0.99, train_end: dt.date = dt.date(2019, 7, 1), keys=None,
                   months: DataFrame | None = None) -> DataFrame:
    """Panel rows with features, the targets, role flags and the decay weight.

    ``months`` holds the months of ``panel`` where they can be had for less than computing it.
    """
    keys = keys or ["product_id", "customer_id"]
    feats = panel.select(
        *keys, "fecha", "tn", "cust_request_tn", "stock_final",
        *[W.lag_col(c, k, keys).alias(f"{c}_lag_{k}") for c, ks in LAG_SPEC for k in ks],
        *[W.rolling(s, "tn", n, None, keys).alias(f"tn_rolling_{s}_{n}") for s, n in ROLL_SPEC],
        W.lead_col("tn", 2, keys).alias("target"),
        (W.lead_col("tn", 1, keys) - F.col("tn")).alias("target_1"),
        (W.lead_col("tn", 2, keys) - W.lead_col("tn", 1, keys)).alias("target_2"))
    months = panel.select("fecha").distinct() if months is None else months
    feats = calendar.add_date_features(feats, months=months)
    roles = SP.time_roles(months, test_month, gap)
    weights = SP.decay_weights(months, train_end, decay)
    return feats.join(F.broadcast(roles), "fecha").join(F.broadcast(weights), "fecha")


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    """Vector of the features with NULL, NaN and +-inf replaced by 0; features that are vectors join as they are."""
    clean = df.withColumns({f"_f_{c}": F.col(c) if isinstance(df.schema[c].dataType, VectorUDT) else finite_or_zero(c)
                            for c in features})
    va = VectorAssembler(inputCols=[f"_f_{c}" for c in features], outputCol=out)
    return va.transform(clean).drop(*[f"_f_{c}" for c in features])


def with_validation_flag(df: DataFrame, share: float = 0.2, seed: int = 7) -> DataFrame:
    """Reproducible validation indicator: a hash of the row key, not of its position."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in KEY if c in df.columns], F.lit(seed)), F.lit(1000))
    return df.withColumn("is_valid", bucket < F.lit(int(share * 1000)))


def gbt(label: str = "target", weight: str | None = "weight", max_iter: int = 40, max_depth: int = 5,
        step_size: float = 0.1, subsampling: float = 0.8, seed: int = 42, validation: bool = True,
        min_instances: int = 20, feature_subset: str = "all") -> GBTRegressor:
    params = dict(featuresCol="features", labelCol=label, predictionCol="prediction", maxIter=max_iter,
                  maxDepth=max_depth, stepSize=step_size, subsamplingRate=subsampling, seed=seed,
                  minInstancesPerNode=min_instances, featureSubsetStrategy=feature_subset, maxBins=64)
    if weight:
        params["weightCol"] = weight
    if validation:
        params["validationIndicatorCol"] = "is_valid"
        params["validationTol"] = 0.001
    return GBTRegressor(**params)


def fit_gbt(train: DataFrame, features: list[str], label: str = "target", **kw):
    """Fit a boosted-tree regressor on labelled rows (NULL labels dropped first)."""
    rows = assemble(train.filter(F.col(label).isNotNull()), features)
    if kw.get("validation", True):
        rows = with_validation_flag(rows)
    return gbt(label=label, **kw).fit(rows)


def learners(label: str = "target", seed: int = 42) -> dict:
    """Three kinds of learners with comparable settings: boosted trees, a bagged tree ensemble and ridge regression."""
    shared = dict(featuresCol="features", labelCol=label, predictionCol="prediction", weightCol="weight")
    return {"boosted_trees": gbt(label, max_iter=30, seed=seed),
            "other_trees": RandomForestRegressor(numTrees=40, maxDepth=8, minInstancesPerNode=5, maxBins=64,
                                                 subsamplingRate=0.6, seed=seed, **shared),
            "ridge": LinearRegression(regParam=0.1, elasticNetParam=0.0, **shared)}


def fit_learner(estimator, rows: DataFrame, features: list[str], label: str = "target"):
    """Fit any Spark ML estimator on the labelled rows; it may use their ``weight`` and ``is_valid`` columns."""
    return estimator.fit(with_validation_flag(assemble(rows.filter(F.col(label).isNotNull()), features)))


def predict(model, rows: DataFrame, features: list[str], out: str = "prediction") -> DataFrame:
    scored = model.transform(assemble(rows, features))
    return scored.withColumnRenamed("prediction", out).drop("features") if out != "prediction" \
        else scored.drop("features")


def fit_classifier(train: DataFrame, features: list[str], label: str, seed: int = 42, max_iter: int = 30):
    rows = assemble(train.filter(F.col(label).isNotNull()), features)
    rows = rows.withColumn("_y", F.col(label).cast("double"))
    clf = GBTClassifier(featuresCol="features", labelCol="_y", maxIter=max_iter, maxDepth=5, seed=seed,
                        weightCol="weight", minInstancesPerNode=20, maxBins=64)
    return clf.fit(rows)


def positive_probability(model, rows: DataFrame, features: list[str]) -> DataFrame:
    scored = model.transform(assemble(rows, features))
    return scored.withColumn("prob_positive", vector_to_array("probability")[1]) \
                 .drop("features", "rawPrediction", "probability", "prediction")


def ridge(train: DataFrame, features: list[str], label: str, alpha: float = 1.0):
    """Ridge regression: minimise sum (y - b - w.x)^2 + alpha |w|^2, intercept free, raw features.

    Spark's normal-equation solver minimises (1/2n) sum r^2 + (lambda/2) |w|^2
    on a label scaled by its standard deviation, so lambda = alpha * std(y) / n
    gives the stated objective.
    """
    rows = assemble(train.filter(F.col(label).isNotNull()), features)
    stats = rows.agg(F.count("*").alias("n"), F.stddev_pop(label).alias("sd")).first()
    n, sd = stats["n"], stats["sd"] or 0.0
    reg = alpha * sd / n if n and sd > 0 else 0.0
    lr = LinearRegression(featuresCol="features", labelCol=label, regParam=reg, elasticNetParam=0.0,
                          standardization=False, solver="normal", fitIntercept=True)
    return lr.fit(rows)


def importance_table(model, features: list[str], spark) -> DataFrame:
    """Feature importances of a tree ensemble, rank 1 the greatest (ties by name)."""
    imp = model.featureImportances.toArray().tolist()
    rows = sorted(zip(features, imp), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(i + 1, f, float(v)) for i, (f, v) in enumerate(rows)],
                                 "rank INT, feature STRING, importance DOUBLE")


def draw_settings(n_trials: int, seed: int = 42) -> list[dict]:
    """Random boosted-tree settings from fixed ranges."""
    rng = random.Random(seed)
    out = []
    for _ in range(n_trials):
        out.append({"step_size": round(10 ** rng.uniform(-2, -0.5), 5),
                    "max_iter": rng.randint(10, 60),
                    "max_depth": rng.randint(3, 8),
                    "subsampling": round(rng.uniform(0.5, 1.0), 3),
                    "feature_subset": rng.choice(["all", "onethird", "sqrt", "0.5", "0.8"]),
                    "min_instances": rng.randint(5, 100)})
    return out


def settings_json(s: dict) -> str:
    return json.dumps(s, sort_keys=True)
