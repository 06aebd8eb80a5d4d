"""How the known facts of each month changed from one delivery month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.sources.facts import FACT_KEY, winner_struct


def fact_versions(valid: DataFrame) -> DataFrame:
    """Each version of a fact: when it was delivered (``since``), its tons, and those it replaced.

    Of several lines of a fact in one delivery month, only the one that wins is a version.  A later month
    always wins over an earlier one.  Lines without a delivery time count as delivered in the first month.
    """
    month = F.trunc(F.col("load_ts").cast("date"), "month")
    least = valid.agg(F.min(month)).first()[0]
    latest = valid.groupBy(*FACT_KEY, F.coalesce(month, F.lit(least)).alias("since")).agg(F.max(winner_struct()).alias("w"))
    before = Window.partitionBy(*FACT_KEY).orderBy("since")
    return latest.select(*FACT_KEY, "since", F.col("w.fecha").alias("fecha"), F.col("w.tn").alias("tn"),
                         F.lag("w.tn").over(before).alias("old_tn"), (F.row_number().over(before) == 1).alias("is_new"))


def revision_history(valid: DataFrame) -> DataFrame:
    """Known facts and their total tons per delivery month (``as_of``) and sale month.

    Versions are first counted by both months.  Running sums over that small table give the totals, so the
    facts known at each time are never listed.
    """
    tons = F.coalesce("tn", F.lit(0.0)) - F.when(F.col("is_new"), 0.0).otherwise(F.coalesce("old_tn", F.lit(0.0)))
    changes = fact_versions(valid).groupBy("fecha", F.col("since").alias("as_of")).agg(
        F.count_if("is_new").alias("n_new"),
        F.count_if(~F.col("is_new") & ~F.col("tn").eqNullSafe(F.col("old_tn"))).alias("n_corrected"),
        F.sum(tons).alias("tons"))
    by_time = Window.partitionBy("fecha").orderBy("as_of")
    known = by_time.rowsBetween(Window.unboundedPreceding, 0)
    # Each row stands for its own month and for those up to the next change.
    end = F.add_months(F.max("as_of").over(Window.partitionBy()), 1)
    totals = changes.withColumns({"n_facts": F.sum("n_new").over(known), "total_tn": F.sum("tons").over(known),
                                  "until": F.add_months(F.coalesce(F.lead("as_of").over(by_time), end), -1)})
    months = totals.withColumn("month", F.explode(F.sequence("as_of", "until", F.expr("INTERVAL 1 MONTH"))))
    changed = F.col("month") == F.col("as_of")
    return months.select(F.col("month").alias("as_of"), "fecha", "n_facts", "total_tn",
                         F.when(changed, F.col("n_new")).otherwise(0).alias("n_new"),
                         F.when(changed, F.col("n_corrected")).otherwise(0).alias("n_corrected"))
