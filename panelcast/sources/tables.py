"""Readers for the raw tables, always with an explicit schema.

Tables live as Parquet files or folders named ``<table>.parquet`` under one
root folder.  The tab-separated layout of the original feed is read by
:func:`read_tsv` with the same schemas, so both paths produce the same typed
frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SELL_IN_SCHEMA = T.StructType([
    T.StructField("periodo", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("plan_precios_cuidados", T.IntegerType()),
    T.StructField("cust_request_qty", T.DoubleType()),
    T.StructField("cust_request_tn", T.DoubleType()),
    T.StructField("tn", T.DoubleType()),
    T.StructField("load_ts", T.TimestampNTZType()),
])

STOCKS_SCHEMA = T.StructType([
    T.StructField("periodo", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("stock_final", T.DoubleType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("cat1", T.StringType()),
    T.StructField("cat2", T.StringType()),
    T.StructField("cat3", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("sku_size", T.StringType()),
    T.StructField("descripcion", T.StringType()),
])

FORECAST_LIST_SCHEMA = T.StructType([T.StructField("product_id", T.LongType())])

MODEL_FORECASTS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("periodo", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("prediction", T.DoubleType()),
])

MANUAL_WEIGHTS_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("key", T.LongType()),
    T.StructField("weight", T.DoubleType()),
])

SCHEMAS = {
    "sell_in": SELL_IN_SCHEMA,
    "stocks": STOCKS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "forecast_list": FORECAST_LIST_SCHEMA,
    "model_forecasts": MODEL_FORECASTS_SCHEMA,
    "manual_weights": MANUAL_WEIGHTS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tsv(spark: SparkSession, path: str, name: str, header: bool = True) -> DataFrame:
    """Read a tab-separated export of a raw table with its fixed schema."""
    schema = SCHEMAS[name]
    if name == "sell_in":
        # Text exports carry a zone-less timestamp text; parse it after reading.
        text_schema = T.StructType([
            T.StructField(f.name, T.StringType() if f.name == "load_ts" else f.dataType)
            for f in schema.fields])
        from pyspark.sql import functions as F
        df = spark.read.schema(text_schema).option("sep", "\t").option("header", header).csv(path)
        return df.withColumn("load_ts", F.to_timestamp_ntz(F.col("load_ts")))
    return spark.read.schema(schema).option("sep", "\t").option("header", header).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a frame to a new folder (error if it exists: outputs are never replaced)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


class Tables:
    """Lazy access to the raw tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def convert_tsv_to_parquet(spark: SparkSession, src: str, dst: str, name: str) -> DataFrame:
    """Read a tab-separated export of a raw table with its schema and write it as Parquet to a new folder."""
    df = read_tsv(spark, src, name)
    write_parquet(df, dst)
    return spark.read.parquet(dst)


def save_frame(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a frame as Parquet or CSV (with header) into a new folder; other formats are an error."""
    if fmt == "parquet":
        df.write.mode("errorifexists").parquet(path)
    elif fmt == "csv":
        df.write.mode("errorifexists").option("header", True).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return path


def register_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> list[str]:
    """Register the raw tables of a folder as temporary views under their table names, for ``spark.sql``."""
    names = names or list(SCHEMAS)
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return names
