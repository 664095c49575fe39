"""Bring the stored daily reports up to date after late hits.

Hits keep arriving for days that were loaded long ago. A restatement finds the
days that new arrivals belong to and replaces those days, and only those, in
three tables: the per-feed daily KPIs, the full-episode consumption and the
month-to-date titles (where later days of the month follow from them).

The new rows of all three tables are first staged in a state folder and the
run is logged as prepared; then the tables are replaced from the staged copy.
A run that stops after that point is finished by the next one from the same
copy, so the tables never stay at odds with each other.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiflow.plans.loads import (FEED_KPI_SCHEMA, FULL_EPISODE_SCHEMA, empty_partitions,
                                 full_episode_rows)
from kpiflow.plans.pipeline import (FEED_SCOPES, TITLE_SCOPES, daily_kpi_from_rows,
                                    load_rule_sheets, rule_rows)
from kpiflow.plans.reports import MTD_SCHEMA, mtd_table_rows, title_day_rows_from
from kpiflow.session import checkpoint_root
from kpiflow.sources.sinks import overwrite_partitions, read_table_or_none
from kpiflow.sources.tables import Tables


@dataclass(frozen=True)
class DailyTable:
    """One of the restated tables: its columns, partitions, and where feed and streams stand."""

    name: str
    schema: T.StructType
    partitions: tuple[str, ...]
    feed: str
    streams: str


DAILY_KPI = DailyTable("daily_kpi", FEED_KPI_SCHEMA, ("feed", "day_dt"), "feed", "streams")
FULL_EPISODE = DailyTable("full_episode", FULL_EPISODE_SCHEMA, ("feed", "day_dt"), "feed", "streams")
MTD_TITLE = DailyTable("mtd_title", MTD_SCHEMA, ("month_id",), "scope", "day_streams")
RESTATED = (DAILY_KPI, FULL_EPISODE, MTD_TITLE)

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("event", T.StringType()),
    T.StructField("received_upto", T.TimestampType()),
])
CHANGED_SCHEMA = T.StructType([
    T.StructField("table_nm", T.StringType()), T.StructField("feed", T.StringType()),
    T.StructField("day_dt", T.DateType()), T.StructField("streams_before", T.LongType()),
])
Days = dict[str, list[_dt.date]]


def changed_days(hits: DataFrame, since) -> tuple[Days, _dt.datetime | None]:
    """Per feed, the days of hits received at ``since`` or later, and the latest such arrival.

    One row per feed and day reaches the driver, so the size is bounded by the calendar.
    """
    feeds = sorted({f for s in FEED_SCOPES for f in s.feeds})
    new = hits.where(F.col("feed").isin(*feeds))
    if since is not None:
        new = new.where(F.col("received_ts") >= F.lit(since))
    days: Days = {}
    latest = None
    for row in new.groupBy("feed", "day_dt").agg(F.max("received_ts").alias("latest")).collect():
        days.setdefault(row["feed"], []).append(row["day_dt"])
        latest = row["latest"] if latest is None else max(latest, row["latest"])
    return days, latest


def title_days(days: Days) -> Days:
    """Changed days by title scope; a scope of several feeds changes with any of them."""
    scoped = {s.name: sorted({d for f in s.feeds for d in days.get(f, [])}) for s in TITLE_SCOPES}
    return {name: found for name, found in scoped.items() if found}


def _on(days: Days, feed: str) -> Column:
    """Rows of the given days, told apart by the feed column."""
    found = F.lit(False)
    for name, dates in days.items():
        found = found | ((F.col(feed) == name) & F.col("day_dt").isin(*dates))
    return found


def _months(days: Days) -> list[int]:
    return sorted({d.year * 100 + d.month for dates in days.values() for d in dates})


def _restated_titles(tables: Tables, sheets: dict, days: Days, stored: DataFrame | None) -> DataFrame:
    """The months of changed days: fresh totals for those days, stored ones for all others."""
    every = sorted({d for dates in days.values() for d in dates})
    hits = tables.hits().where(F.col("day_dt").isin(*every))
    daily = title_day_rows_from(rule_rows(tables, TITLE_SCOPES, hits=hits, sheets=sheets)).where(_on(days, "scope"))
    if stored is not None:
        kept = stored.where(F.col("month_id").isin(*_months(days)) & ~_on(days, "scope"))
        daily = daily.unionByName(kept.select(*daily.columns))
    return mtd_table_rows(daily)


def _streams(table: DataFrame | None, kind: DailyTable, days: Days, name: str) -> DataFrame | None:
    """Total streams per changed feed and day of one table."""
    if table is None:
        return None
    return (table.where(_on(days, kind.feed))
            .groupBy(F.lit(kind.name).alias("table_nm"), F.col(kind.feed).alias("feed"), "day_dt")
            .agg(F.sum(kind.streams).cast("bigint").alias(name)))


def _with_streams(changed: DataFrame, folders: dict[str, str], days: dict[str, Days], name: str) -> DataFrame:
    """Add the tables' present totals to the list of changed days; NULL where a table has none."""
    spark = changed.sparkSession
    totals = spark.createDataFrame([], T.StructType([*CHANGED_SCHEMA.fields[:3], T.StructField(name, T.LongType())]))
    for kind in RESTATED:
        found = _streams(read_table_or_none(spark, folders[kind.name], kind.schema), kind, days[kind.name], name)
        totals = totals if found is None else totals.unionByName(found)
    return changed.join(totals, ["table_nm", "feed", "day_dt"], "left")


class _State:
    """The state folder: the run log and the staged copies of the latest run."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def log(self, run_id: str, event: str, upto) -> None:
        row = self.spark.createDataFrame([(run_id, event, upto)], RUN_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.folder}/runs")

    def runs(self) -> tuple[dict[str, _dt.datetime], _dt.datetime | None]:
        """Runs that were prepared but not finished, and the latest arrival that finished runs covered."""
        logged = read_table_or_none(self.spark, f"{self.folder}/runs", RUN_SCHEMA)
        rows = [] if logged is None else logged.collect()
        done = {r["run_id"] for r in rows if r["event"] == "done"}
        open_runs = {r["run_id"]: r["received_upto"] for r in rows if r["run_id"] not in done}
        return open_runs, max((r["received_upto"] for r in rows if r["run_id"] in done), default=None)

    def stage(self, frame: DataFrame, name: str) -> None:
        frame.write.mode("overwrite").parquet(f"{self.folder}/staged/{name}")

    def staged(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/staged/{name}")

    def staged_days(self) -> dict[str, Days]:
        """Changed days by table, as the staged run found them."""
        days: dict[str, Days] = {kind.name: {} for kind in RESTATED}
        for row in self.staged("changed", CHANGED_SCHEMA).select("table_nm", "feed", "day_dt").collect():
            days[row["table_nm"]].setdefault(row["feed"], []).append(row["day_dt"])
        return days


def _replace_from_stage(state: _State, kind: DailyTable, folder: str, days: Days) -> None:
    """Replace the staged partitions of a table, and empty changed ones that have no rows any more."""
    fresh = state.staged(kind.name, kind.schema)
    overwrite_partitions(fresh, folder, kind.partitions)
    table = read_table_or_none(state.spark, folder, kind.schema)
    if table is None:
        return
    touched = F.col("month_id").isin(*_months(days)) if kind is MTD_TITLE else _on(days, kind.feed)
    present, kept = ({tuple(r) for r in part.select(*kind.partitions).distinct().collect()}
                     for part in (table.where(touched), fresh))
    empty_partitions(state.spark, folder, kind.schema, kind.partitions, sorted(present - kept))


def _stage_run(tables: Tables, folders: dict[str, str], state: _State, days: Days, latest) -> None:
    """Compute the new rows of the changed days into the state folder and log the run as prepared."""
    spark = tables.spark
    sheets = load_rule_sheets(tables, TITLE_SCOPES)
    rows = rule_rows(tables, FEED_SCOPES, hits=tables.hits().where(_on(days, "feed")), sheets=sheets)
    titles = read_table_or_none(spark, folders[MTD_TITLE.name], MTD_SCHEMA)
    by_table = {DAILY_KPI.name: days, FULL_EPISODE.name: days, MTD_TITLE.name: title_days(days)}
    listed = [(name, feed, day, None) for name, found in by_table.items() for feed, dates in found.items() for day in dates]
    changed = spark.createDataFrame(listed, CHANGED_SCHEMA).drop("streams_before")
    state.stage(_with_streams(changed, folders, by_table, "streams_before"), "changed")
    state.stage(daily_kpi_from_rows(rows, extra_keys=("feed",)), DAILY_KPI.name)
    state.stage(full_episode_rows(rows), FULL_EPISODE.name)
    state.stage(_restated_titles(tables, sheets, by_table[MTD_TITLE.name], titles), MTD_TITLE.name)
    state.log(uuid.uuid4().hex, "prepared", latest)


def _finish_run(state: _State, folders: dict[str, str], run_id: str, latest) -> DataFrame:
    """Replace the tables from the staged rows, log the run as done and report its days."""
    days = state.staged_days()
    for kind in RESTATED:
        _replace_from_stage(state, kind, folders[kind.name], days[kind.name])
    state.log(run_id, "done", latest)
    return _with_streams(state.staged("changed", CHANGED_SCHEMA), folders, days, "streams_after").checkpoint()


def restate_late_days(tables: Tables, folders: dict[str, str], state_folder: str, since=None) -> DataFrame:
    """Restate the days of new arrivals in the three stored tables.

    ``folders`` names the folder of each table (``daily_kpi``, ``full_episode``, ``mtd_title``), and
    ``state_folder`` one that only serves these three. New are the hits received since the latest
    arrival that an earlier run covered, that instant included; the first run takes those received
    at ``since`` or later (all if it is not given).

    Returns one row per table, feed (scope for titles) and changed day with the total streams
    before and after. A run that was stopped is finished first, and its days are in the result.
    """
    checkpoint_root(tables.spark)
    state = _State(tables.spark, state_folder)
    stopped, covered = state.runs()
    earlier = None
    for run_id, covered in stopped.items():
        earlier = _finish_run(state, folders, run_id, covered)
    days, latest = changed_days(tables.hits(), since if covered is None else covered)
    if not days:
        return _no_changes(tables.spark) if earlier is None else earlier
    _stage_run(tables, folders, state, days, latest)
    (run_id, latest), = state.runs()[0].items()
    changes = _finish_run(state, folders, run_id, latest)
    return changes if earlier is None else _joined_reports(earlier, changes)


def _joined_reports(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """One report of two runs: a day's streams before the first and after the second."""
    keys = ["table_nm", "feed", "day_dt"]
    first = earlier.select(*keys, F.struct("streams_before", "streams_after").alias("_first"))
    last = later.select(*keys, F.struct("streams_before", "streams_after").alias("_last"))
    return first.join(last, keys, "full").select(
        *keys, F.coalesce("_first", "_last")["streams_before"].alias("streams_before"),
        F.coalesce("_last", "_first")["streams_after"].alias("streams_after"))


def _no_changes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], T.StructType([*CHANGED_SCHEMA.fields, T.StructField("streams_after", T.LongType())]))
