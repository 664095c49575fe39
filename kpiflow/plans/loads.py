"""Incremental, rerunnable loads of the KPI tables.

Targets are parquet folders partitioned by day (and feed, for per-feed
tables). A load reads the target's latest day as its mark, computes only the
days after it (the day bound reaches the hit scan), and replaces whole day
partitions with dynamic partition overwrite, so a rerun never doubles a day.

A small run log inside the target (``_load_log``, ignored by parquet
readers) records when a load starts and finishes. If a run stopped after
some partitions were committed, the next run resumes from the first day of
the unfinished run, rewriting those days whole.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiflow.functions.dates import as_date, month_end_date, month_id, previous_month_id
from kpiflow.operators.exclusions import DEFAULT_EXCLUSIONS, drop_unwanted_traffic
from kpiflow.operators.measures import DAILY_KEYS, MEASURES
from kpiflow.plans.pipeline import (FEED_SCOPES, WAREHOUSE_SCOPE, RuleScope, daily_kpi_from_rows,
                                    load_rule_sheets, rule_rows)
from kpiflow.sources.sinks import overwrite_partitions, read_partitioned, read_table_or_none
from kpiflow.sources.tables import Tables

log = logging.getLogger(__name__)

DEFAULT_RUN_DATE = "2025-01-01"
LOG_FOLDER = "_load_log"

DAILY_KPI_SCHEMA = T.StructType(
    [T.StructField("day_dt", T.DateType())]
    + [T.StructField(k, T.StringType()) for k in DAILY_KEYS[1:]]
    + [T.StructField("streams", T.LongType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES[1:]])

LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("slice", T.StringType()),
    T.StructField("first_day", T.DateType()),
    T.StructField("logged_at", T.TimestampType()),
])


@dataclass
class LoadResult:
    """Outcome of one load: status and first day loaded per slice, and the table."""

    status: dict[str, str]
    mark: dict[str, _dt.date | None]
    first_day: dict[str, _dt.date | None]
    table: DataFrame
    runs: list[str] = field(default_factory=list)


def load_status(mark: _dt.date | None, run_date: _dt.date) -> str:
    """'empty', 'current' (mark is the day before the run date), 'behind'
    (older than two days before) or 'due'."""
    if mark is None:
        return "empty"
    if mark == run_date - _dt.timedelta(days=1):
        return "current"
    if mark < run_date - _dt.timedelta(days=2):
        return "behind"
    return "due"


def _log_path(target: str) -> str:
    return target.rstrip("/") + "/" + LOG_FOLDER


def write_log(spark: SparkSession, target: str, run_id: str, event: str,
               firsts: dict[str, _dt.date | None]) -> None:
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    rows = [(run_id, event, s, d, now) for s, d in firsts.items()]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
        _log_path(target))


def unfinished_runs(spark: SparkSession, target: str) -> tuple[dict[str, _dt.date | None], list[str]]:
    """Runs that started but never finished: the earliest first day per slice, and their ids.

    A first day of None stands for a run that was to load everything.
    """
    logged = read_table_or_none(spark, _log_path(target), LOG_SCHEMA)
    if logged is None:
        return {}, []
    done = logged.where(F.col("event") == "done").select("run_id").distinct()
    open_runs = (logged.where(F.col("event") == "start").join(done, "run_id", "left_anti")
                 .select("run_id", "slice", "first_day").collect())
    starts: dict[str, _dt.date | None] = {}
    for run in open_runs:
        known = starts.get(run["slice"], run["first_day"])
        starts[run["slice"]] = None if None in (known, run["first_day"]) else min(known, run["first_day"])
    return starts, sorted({run["run_id"] for run in open_runs})


def close_runs(spark: SparkSession, target: str, run_ids: list[str],
                firsts: dict[str, _dt.date | None]) -> None:
    """Mark a run done, with the stopped runs whose days it has loaded again."""
    for run_id in run_ids:
        write_log(spark, target, run_id, "done", firsts)


def table_marks(table: DataFrame | None, slice_col: str | None, day_col: str = "day_dt"
                ) -> dict[str, _dt.date | None]:
    """Latest day per slice (one value under key '' when unsliced)."""
    if table is None:
        return {}
    if slice_col is None:
        row = table.agg(F.max(day_col).alias("m")).collect()[0]
        return {"": row["m"]} if row["m"] is not None else {}
    return {r[slice_col]: r["m"] for r in
            table.groupBy(slice_col).agg(F.max(day_col).alias("m")).collect()}


def incremental_day_load(spark: SparkSession, target: str, schema: T.StructType,
                         compute, slices: list[str], slice_col: str | None,
                         run_date=DEFAULT_RUN_DATE, prepare=None) -> LoadResult:
    """Generic rerunnable day load.

    ``compute(after)`` returns the rows to add, given ``after`` mapping each
    slice to the last day to keep (None loads every day). ``prepare`` runs
    before anything is written (e.g. the rule check) so a bad rule fails
    with the target untouched.
    """
    r = as_date(run_date)
    if prepare is not None:
        prepare()
    existing = read_table_or_none(spark, target, schema)
    marks = table_marks(existing, slice_col)
    pending, stopped = unfinished_runs(spark, target)
    keys = slices if slice_col is not None else [""]
    status, after, firsts = {}, {}, {}
    for s in keys:
        m = marks.get(s)
        status[s] = load_status(m, r)
        keep_until = m
        if s in pending:
            resume = None if pending[s] is None else pending[s] - _dt.timedelta(days=1)
            keep_until = None if None in (keep_until, resume) else min(keep_until, resume)
        if status[s] == "current" and s not in pending:
            continue
        after[s] = keep_until
        firsts[s] = None if keep_until is None else keep_until + _dt.timedelta(days=1)
    run_id = uuid.uuid4().hex
    if after:
        rows = compute(after)
        parts = ([slice_col] if slice_col else []) + ["day_dt"]
        write_log(spark, target, run_id, "start", firsts)
        overwrite_partitions(rows.select(*schema.fieldNames()), target, parts)
        close_runs(spark, target, [*stopped, run_id], firsts)
    for s in keys:
        log.info("load %s slice=%r status=%s first_day=%s", target, s, status[s], firsts.get(s))
    table = read_partitioned(spark, target, schema)
    return LoadResult(status, marks, firsts, table, [run_id] if after else [])


def _after_filter(after: dict[str, _dt.date | None], slice_col: str | None):
    cond = None
    for s, m in after.items():
        c = F.lit(True) if m is None else (F.col("day_dt") > F.lit(m))
        if slice_col is not None:
            c = (F.col(slice_col) == F.lit(s)) & c
        cond = c if cond is None else (cond | c)
    return cond


class _Rules:
    """Reads and checks a run's worksheets once, before anything is written."""

    def __init__(self, tables: Tables, scopes):
        self.tables, self.scopes, self.sheets = tables, scopes, None

    def __call__(self):
        self.sheets = load_rule_sheets(self.tables, self.scopes)

    def rows(self, hits: DataFrame) -> DataFrame:
        if self.sheets is None:
            self()
        return rule_rows(self.tables, self.scopes, hits=hits, sheets=self.sheets)


def load_daily_kpi(tables: Tables, target: str, run_date=DEFAULT_RUN_DATE,
                   scopes: tuple[RuleScope, ...] = WAREHOUSE_SCOPE) -> LoadResult:
    """Add every day after the target's latest day to the daily KPI table."""
    rules = _Rules(tables, scopes)

    def compute(after):
        hits = tables.hits().where(_after_filter(after, None))
        return daily_kpi_from_rows(rules.rows(hits))
    return incremental_day_load(tables.spark, target, DAILY_KPI_SCHEMA, compute, [""], None,
                                run_date, prepare=rules)


def daily_video_kpi_load(spark: SparkSession, source_dir: str, target: str | None = None,
                         run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Incremental daily KPI load into ``target`` (a fresh work folder when omitted)."""
    from kpiflow.session import new_work_dir
    target = target or new_work_dir(spark, "daily_video_kpi")
    return load_daily_kpi(Tables(spark, source_dir), target, run_date).table


FEED_KPI_SCHEMA = T.StructType([T.StructField("feed", T.StringType())]
                               + list(DAILY_KPI_SCHEMA.fields))


def load_daily_kpi_by_feed(tables: Tables, target: str, run_date=DEFAULT_RUN_DATE,
                           scopes: tuple[RuleScope, ...] = FEED_SCOPES) -> LoadResult:
    """Per-feed daily KPI table; each feed loads the days after its own mark."""
    feeds = [f for s in scopes for f in s.feeds]

    rules = _Rules(tables, scopes)

    def compute(after):
        hits = tables.hits().where(_after_filter(after, "feed"))
        return daily_kpi_from_rows(rules.rows(hits), extra_keys=("feed",))
    return incremental_day_load(tables.spark, target, FEED_KPI_SCHEMA, compute, feeds, "feed",
                                run_date, prepare=rules)


def daily_kpi_by_feed_load(spark: SparkSession, source_dir: str, target: str | None = None,
                           run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per-feed daily KPI table after a load (from empty when no target is given)."""
    from kpiflow.session import new_work_dir
    target = target or new_work_dir(spark, "daily_kpi_by_feed")
    return load_daily_kpi_by_feed(Tables(spark, source_dir), target, run_date).table


FULL_EPISODE_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("day_dt", T.DateType()),
    T.StructField("series_group", T.StringType()), T.StructField("streams", T.LongType()),
    T.StructField("watch_min", T.DoubleType()), T.StructField("qualified_streams", T.LongType()),
])


def full_episode_rows(rows: DataFrame) -> DataFrame:
    """Daily full-episode consumption per feed and series from rule-derived rows."""
    start = F.col("media_start_cnt")
    fe = rows.where((F.col("video_form") == "full episode") & (F.col("discard") == "N"))
    return (fe.withColumn("series_group", F.col("series_group").cast("string"))
            .groupBy("feed", "day_dt", "series_group")
            .agg(F.sum(start).cast("bigint").alias("streams"),
                 (F.sum("watch_sec") / F.lit(60.0)).cast("double").alias("watch_min"),
                 F.sum(F.when(F.col("qualified") == "Y", start).otherwise(F.lit(0)))
                 .cast("bigint").alias("qualified_streams")))


def load_full_episode(tables: Tables, target: str, run_date=DEFAULT_RUN_DATE) -> LoadResult:
    """Incrementally loaded daily full-episode table, one mark per feed."""
    feeds = [f for s in FEED_SCOPES for f in s.feeds]

    rules = _Rules(tables, FEED_SCOPES)

    def compute(after):
        hits = tables.hits().where(_after_filter(after, "feed"))
        return full_episode_rows(rules.rows(hits))
    return incremental_day_load(tables.spark, target, FULL_EPISODE_SCHEMA, compute, feeds,
                                "feed", run_date, prepare=rules)


def full_episode_daily_load(spark: SparkSession, source_dir: str, target: str | None = None,
                            run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Full-episode daily table after a load (from empty when no target is given)."""
    from kpiflow.session import new_work_dir
    target = target or new_work_dir(spark, "full_episode_daily")
    return load_full_episode(Tables(spark, source_dir), target, run_date).table


# ---------------------------------------------------------------- monthly loads

MONTHLY_BRAND_SCHEMA = T.StructType([
    T.StructField("month_id", T.IntegerType()), T.StructField("feed", T.StringType()),
    T.StructField("brand_nm", T.StringType()), T.StructField("streams", T.LongType()),
    T.StructField("watch_min", T.DoubleType()), T.StructField("total_min", T.DoubleType()),
    T.StructField("viewers", T.LongType()),
])


def monthly_brand_rows(rows: DataFrame) -> DataFrame:
    """Monthly streams, minutes and distinct viewers per feed and brand."""
    return (rows.withColumn("month_id", month_id("day_dt"))
            .groupBy("month_id", "feed", "brand_nm")
            .agg(F.sum("media_start_cnt").cast("bigint").alias("streams"),
                 (F.sum("watch_sec") / F.lit(60.0)).cast("double").alias("watch_min"),
                 (F.sum("total_sec") / F.lit(60.0)).cast("double").alias("total_min"),
                 F.countDistinct("registration_id").alias("viewers")))


def last_finished_month(run_date) -> int:
    """Latest month whose last day is before ``run_date``."""
    r = as_date(run_date)
    first = r.replace(day=1) - _dt.timedelta(days=1)
    return first.year * 100 + first.month


def load_monthly_brand_kpi(tables: Tables, target: str, run_date=DEFAULT_RUN_DATE) -> LoadResult:
    """Add each finished month after the target's latest month id.

    The first run creates the table from the first month on; later runs
    insert only newer finished months. Months are whole partitions, so a
    rerun replaces rather than doubles them.
    """
    spark = tables.spark
    rules = _Rules(tables, FEED_SCOPES)
    rules()
    existing = read_table_or_none(spark, target, MONTHLY_BRAND_SCHEMA)
    mark = None
    if existing is not None:
        mark = existing.agg(F.max("month_id").alias("m")).collect()[0]["m"]
    latest = mark
    pending, stopped = unfinished_runs(spark, target)
    if "" in pending:
        mark = previous_month_id(pending[""]) if pending[""] is not None and mark is not None else None
    last = last_finished_month(run_date)
    hits = tables.hits().where(F.col("day_dt") <= F.lit(month_end_date(last)))
    if mark is not None:
        hits = hits.where(F.col("day_dt") > F.lit(month_end_date(mark)))
    status = {"": "empty" if latest is None else ("current" if latest >= last else "due")}
    if mark is None or mark < last:
        first = None if mark is None else month_end_date(mark) + _dt.timedelta(days=1)
        run_id = uuid.uuid4().hex
        write_log(spark, target, run_id, "start", {"": first})
        rows = monthly_brand_rows(rules.rows(hits))
        overwrite_partitions(rows.select(*MONTHLY_BRAND_SCHEMA.fieldNames()), target,
                             ["month_id"])
        close_runs(spark, target, [*stopped, run_id], {"": first})
    table = read_partitioned(spark, target, MONTHLY_BRAND_SCHEMA)
    return LoadResult(status, {"": None}, {"": None}, table)


def monthly_brand_kpi_load(spark: SparkSession, source_dir: str, target: str | None = None,
                           run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Monthly brand KPI table after a load (from empty when no target is given)."""
    from kpiflow.session import new_work_dir
    target = target or new_work_dir(spark, "monthly_brand_kpi")
    return load_monthly_brand_kpi(Tables(spark, source_dir), target, run_date).table


# ---------------------------------------------------------------- day reloads

def empty_partitions(spark: SparkSession, target: str, schema: T.StructType, partition_cols,
                     partitions: list[tuple]) -> None:
    """Empty whole partitions through a static ``INSERT OVERWRITE`` of no rows.

    ``partitions`` holds the values of ``partition_cols`` (text, dates or
    numbers). A session-scoped external table is laid over ``target`` for the
    statements; dropping it afterwards leaves the data in place.
    """
    if not partitions:
        return
    name = f"kpiflow_reload_{uuid.uuid4().hex[:12]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY ({', '.join(partition_cols)}) "
              f"LOCATION '{target}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                            for f in schema.fields if f.name not in partition_cols)
        for values in partitions:
            place = ", ".join(f"{c} = {_sql_literal(v)}" for c, v in zip(partition_cols, values))
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({place}) SELECT {nothing} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _sql_literal(value) -> str:
    if isinstance(value, _dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    return str(value)


def reload_day_range(tables: Tables, target: str, from_day, to_day,
                     scopes: tuple[RuleScope, ...] = WAREHOUSE_SCOPE) -> DataFrame:
    """Replace every day in [from_day, to_day] of the daily KPI table whole.

    Days outside the range are untouched. A day in range that no longer has
    rows is emptied. Rerunning (also after a stop) gives the same table.
    """
    spark = tables.spark
    lo, hi = as_date(from_day), as_date(to_day)
    rules = _Rules(tables, scopes)
    rules()
    in_range = (F.col("day_dt") >= F.lit(lo)) & (F.col("day_dt") <= F.lit(hi))
    hits = tables.hits().where(in_range)
    rows = daily_kpi_from_rows(rules.rows(hits))
    existing = read_table_or_none(spark, target, DAILY_KPI_SCHEMA)
    if existing is not None:
        # Days that will get rows are those with at least one wanted hit; the
        # lists hold at most one entry per day of the range.
        feeds = sorted({f for s in scopes for f in s.feeds})
        wanted = drop_unwanted_traffic(hits.where(F.col("feed").isin(*feeds)), DEFAULT_EXCLUSIONS)
        fresh = {r["day_dt"] for r in wanted.select("day_dt").distinct().collect()}
        old = {r["day_dt"] for r in existing.where(in_range).select("day_dt").distinct().collect()}
        empty_partitions(spark, target, DAILY_KPI_SCHEMA, ["day_dt"], [(d,) for d in sorted(old - fresh)])
    overwrite_partitions(rows.select(*DAILY_KPI_SCHEMA.fieldNames()), target, ["day_dt"])
    return read_partitioned(spark, target, DAILY_KPI_SCHEMA)


def load_gaps(expected: DataFrame, target: DataFrame) -> DataFrame:
    """Days with rows in ``expected`` but none in ``target``, up to the target's mark.

    ``expected`` and ``target`` both have the daily KPI columns; the result
    gives each gap day with its source streams, ready to reload.
    """
    mark = target.agg(F.max("day_dt").alias("m")).collect()[0]["m"]
    source = expected.groupBy("day_dt").agg(F.sum("streams").cast("bigint").alias("source_streams"))
    if mark is None:
        return source.where(F.lit(False))
    present = target.select("day_dt").distinct()
    return source.where(F.col("day_dt") <= F.lit(mark)).join(present, "day_dt", "left_anti")


def find_load_gaps(tables: Tables, target: str,
                   scopes: tuple[RuleScope, ...] = WAREHOUSE_SCOPE) -> DataFrame:
    """Gap days of the daily KPI table at ``target`` against a fresh computation."""
    expected = daily_kpi_from_rows(rule_rows(tables, scopes))
    existing = read_partitioned(tables.spark, target, DAILY_KPI_SCHEMA)
    return load_gaps(expected, existing)
