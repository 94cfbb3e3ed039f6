"""Declared schemas of the lead-scoring inputs and readers for them.

Every input is read with a declared schema, never inferred, from Parquet tables
(``<location>/<name>.parquet``) or from CSV files with a header.  Selecting the
declared columns right after the scan lets Catalyst prune the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, I, DT, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "leads": _schema(("lead_id", S), ("last_contact_date", DT), ("n_contacts_total", L),
                     ("total_premium_brl", D), ("converted", I)),
    "raw_events": _schema(("lead_id", S), ("event_date", DT), ("event_type", S), ("channel", S),
                          ("ingested_at", TS)),
    "lead_products": _schema(("lead_id", S), ("product_code", S), ("is_active", I)),
    "crm_profiles": _schema(("lead_id", S), ("broker_segment", S), ("lead_source", S), ("uf", S),
                            ("customer_age", I), ("customer_income_band", S), ("campaign_id", S)),
    "dim_leads": _schema(("lead_id", S), ("status", S), ("partition_date", DT), ("customer_id", L),
                         ("broker_id", S), ("product_target", S), ("assigned_to", S)),
    "dim_customers": _schema(("customer_id", L), ("cpf_cnpj", S), ("customer_name", S), ("uf", S),
                             ("customer_segment", S)),
    "stg_lead_arguments": _schema(("lead_id", S), ("argument_code", S), ("relevance_score", D),
                                  ("argument_date", DT)),
    "propensity_predictions": _schema(("prediction", S)),
    "broker_capacity": _schema(("broker_id", S), ("calls_per_day", I)),
}

#: The inputs of the training feature matrix.
TABLES_FOR_TRAINING = ("leads", "raw_events", "lead_products", "crm_profiles")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project a frame onto the declared schema of table ``name`` (order and types)."""
    schema = SCHEMAS[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``location``."""
    return conform(spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet"), name)


def read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a CSV file (or folder) with a header, using the declared schema of ``name``.

    Columns are found by their names in the header; a missing one is an error. ISO dates and
    timestamps parse directly; a malformed value becomes NULL.
    """
    text = (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))
    return text.select(*[text[f.name].try_cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header (no index column exists in a DataFrame)."""
    (df.write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


class Tables:
    """Lazy accessor for the input tables of one location (Parquet folder or CSV folder)."""

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet"):
        self.spark, self.location, self.fmt = spark, location.rstrip("/"), fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if self.fmt == "csv":
            return read_csv(self.spark, f"{self.location}/{name}.csv", name)
        return read_table(self.spark, self.location, name)
