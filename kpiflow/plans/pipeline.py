"""The rule-driven KPI pipeline: exclusions, catalog join, four rule stages.

``rule_rows`` builds the row-level view every KPI report starts from. A rule
scope names which feeds it covers and which worksheet supplies its rules; a
run with several scopes derives each in its own branch and unions them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiflow.operators.exclusions import DEFAULT_EXCLUSIONS, Exclusions, drop_unwanted_traffic
from kpiflow.operators.joins import attach_catalog
from kpiflow.operators.measures import DAILY_KEYS, RULE_KEYS, kpi_sums, string_keys
from kpiflow.operators.rules import apply_rule_stages, fetch_worksheets, require_usable
from kpiflow.sources.tables import Tables


@dataclass(frozen=True)
class RuleScope:
    """Feeds covered by one rule worksheet, reported under ``name``."""

    name: str
    feeds: tuple[str, ...]
    worksheet: str


# The clickstream warehouse job: site feed with the main worksheet.
WAREHOUSE_SCOPE = (RuleScope("site", ("site",), "warehouse_main"),)
# Each collection feed with its own worksheet.
FEED_SCOPES = (RuleScope("site", ("site",), "site_feed"),
               RuleScope("ott", ("ott",), "ott_feed"))
# Title reports: each feed, plus both feeds together under their shared sheet.
TITLE_SCOPES = FEED_SCOPES + (RuleScope("all", ("site", "ott"), "all_feeds"),)


def joined_hits(tables: Tables, scopes: tuple[RuleScope, ...], hits: DataFrame | None = None,
                exclusions: Exclusions = DEFAULT_EXCLUSIONS) -> DataFrame:
    """Wanted hits of the scopes' feeds, left-joined to the catalog."""
    hits = tables.hits() if hits is None else hits
    feeds = sorted({f for s in scopes for f in s.feeds})
    kept = drop_unwanted_traffic(hits.where(F.col("feed").isin(*feeds)), exclusions)
    return attach_catalog(kept, tables.catalog())


def load_rule_sheets(tables: Tables, scopes: tuple[RuleScope, ...]) -> dict:
    """Read the scopes' worksheets once and check every rule at its stage.

    Raises :class:`~kpiflow.operators.rules.RuleError` naming each missing
    or unusable rule, before any data is touched.
    """
    sheets = fetch_worksheets(tables.rules(), sorted({s.worksheet for s in scopes}))
    schema = joined_hits(tables, scopes).schema
    for ws, rules in sheets.items():
        require_usable(tables.spark, ws, rules, schema)
    return sheets


def rule_rows(tables: Tables, scopes: tuple[RuleScope, ...] = WAREHOUSE_SCOPE, *,
              hits: DataFrame | None = None, exclusions: Exclusions = DEFAULT_EXCLUSIONS,
              sheets: dict | None = None) -> DataFrame:
    """Row-level rule view: one row per joined hit row and scope, repeats kept.

    ``sheets`` are rules already read by :func:`load_rule_sheets`; without
    them the worksheets are read and checked here. ``hits`` may be a
    streaming DataFrame; the catalog and sheet stay static.

    Each scope is its own branch (its feeds, its worksheet's expressions),
    and the branches are unioned. Per-row ``CASE`` over the scope inside one
    projection was measured three to five times slower in CPU; a branch
    reads only its own feeds, so disjoint scopes still read each hit once
    when the hits are laid out by feed.
    """
    if sheets is None:
        sheets = load_rule_sheets(tables, scopes)
    out = None
    for scope in scopes:
        joined = joined_hits(tables, (scope,), hits, exclusions) \
            .withColumn("scope", F.lit(scope.name))
        ruled = apply_rule_stages(joined, sheets[scope.worksheet])
        out = ruled if out is None else out.unionByName(ruled)
    return out


def daily_kpi_from_rows(rows: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum the four measures by day and the 16 rule keys (NULL is a group)."""
    keyed = string_keys(rows, RULE_KEYS)
    keys = list(extra_keys) + list(DAILY_KEYS)
    return keyed.groupBy(*keys).agg(*kpi_sums()).select(*keys, "streams", "watch_min",
                                                          "total_min", "available_min")


def daily_kpi(tables: Tables, scopes: tuple[RuleScope, ...] = WAREHOUSE_SCOPE,
              hits: DataFrame | None = None) -> DataFrame:
    """Daily KPI table of one rule scope."""
    return daily_kpi_from_rows(rule_rows(tables, scopes, hits=hits))


def daily_kpi_per_feed(tables: Tables, scopes: tuple[RuleScope, ...] = FEED_SCOPES,
                       hits: DataFrame | None = None) -> DataFrame:
    """Daily KPI table computed per feed with each feed's worksheet, in one result."""
    rows = rule_rows(tables, scopes, hits=hits).withColumnRenamed("scope", "_scope")
    return daily_kpi_from_rows(rows.drop("_scope"), extra_keys=("feed",))
