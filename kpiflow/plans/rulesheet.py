"""Rule-sheet tools: resolve live rules, validate worksheets, diff two sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiflow.operators.rules import (check_worksheet, fetch_worksheets,
                                     resolve_rule_sheet as _resolve)
from kpiflow.plans.pipeline import FEED_SCOPES, joined_hits
from kpiflow.sources.tables import Tables

VALIDATION_SCHEMA = T.StructType([
    T.StructField("worksheet", T.StringType()),
    T.StructField("filter_name", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("detail", T.StringType()),
])


def resolve_rule_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    """The one live expression per worksheet and exact rule name."""
    return _resolve(Tables(spark, source_dir).rules())


def validate_worksheets(tables: Tables) -> DataFrame:
    """Status of each required rule in every worksheet: ok, missing or invalid.

    Expressions are analysed by Spark against exactly the columns their
    stage can see. Only the required rows of the sheet reach the driver (at
    most 20 per worksheet); the check itself touches no data.
    """
    spark = tables.spark
    names = [r["worksheet"] for r in tables.rules().select("worksheet").distinct().collect()]
    sheets = fetch_worksheets(tables.rules(), sorted(names))
    schema = joined_hits(tables, FEED_SCOPES).schema
    out = []
    for ws, rules in sheets.items():
        for name, row_no, status, detail in check_worksheet(spark, rules, schema):
            out.append((ws, name, row_no, status, detail))
    return spark.createDataFrame(out, VALIDATION_SCHEMA)


def validate_rule_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every worksheet checked for the 20 rules the KPI jobs need."""
    return validate_worksheets(Tables(spark, source_dir)).drop("detail")


def _trimmed(column: str) -> F.Column:
    """Text without white space of any kind around it."""
    return F.regexp_replace(column, r"(?U)^\s+|\s+$", "")


def sheet_diff(sheet: DataFrame, worksheet_a: str, worksheet_b: str,
               names: tuple[str, ...] | None = None) -> DataFrame:
    """Rule names whose live expressions differ between two worksheets."""
    live = _resolve(sheet)
    if names is not None:
        live = live.where(F.col("filter_name").isin(*names))
    a = live.where(F.col("worksheet") == worksheet_a).select(
        "filter_name", F.col("filter_value").alias("a_value"))
    b = live.where(F.col("worksheet") == worksheet_b).select(
        "filter_name", F.col("filter_value").alias("b_value"))
    j = a.join(b, "filter_name", "full")
    change = (F.when(F.col("a_value").isNull(), F.lit("added"))
              .when(F.col("b_value").isNull(), F.lit("removed"))
              .when(_trimmed("a_value") != _trimmed("b_value"), F.lit("changed")))
    return j.withColumn("change", change).where(F.col("change").isNotNull())


def rule_sheet_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule expressions that differ between 'warehouse_main' and 'site_feed'."""
    return sheet_diff(Tables(spark, source_dir).rules(), "warehouse_main", "site_feed")
