"""Business rules kept as a sheet of named SQL expressions.

The sheet has rows ``(worksheet, row_no, filter_name, filter_value)``. For a
worksheet and an exact name, the row with the lowest ``row_no`` is the live
rule. The KPI jobs evaluate 20 rules in four stages; a rule may read the
joined hit and catalog columns plus ``air_date_et``, and the rules of earlier
stages. Rules are parsed and analysed by Spark itself (``F.expr``); nothing
here interprets SQL text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 20 rules the KPI jobs need, by stage. A stage can read the rules of
# earlier stages; ``media_start_cnt`` replaces the hit column of that name.
RULE_STAGES: tuple[tuple[str, ...], ...] = (
    ("watch_sec", "watch_ad_sec", "region", "tv_provider", "distribution",
     "platform", "episode_type"),
    ("total_sec", "qualified", "partner", "video_form", "paywall", "subscriber",
     "device", "series_group", "discard"),
    ("media_start_cnt", "daypart"),
    ("season", "entertainment"),
)
REQUIRED_RULES: tuple[str, ...] = tuple(n for stage in RULE_STAGES for n in stage)


class RuleError(ValueError):
    """A worksheet lacks a required rule or holds one that cannot be used."""


def resolve_rule_sheet(sheet: DataFrame) -> DataFrame:
    """One live rule per worksheet and exact name: the lowest ``row_no`` wins.

    Rows with an empty name are skipped. A plain grouped minimum over
    ``(row_no, filter_value)`` runs as a partial and final aggregate.
    """
    live = (sheet.where(F.col("filter_name") != F.lit(""))
            .groupBy("worksheet", "filter_name")
            .agg(F.min(F.struct("row_no", "filter_value")).alias("w")))
    return live.select("worksheet", "filter_name",
                       F.col("w.row_no").alias("row_no"),
                       F.col("w.filter_value").alias("filter_value"))


@dataclass(frozen=True)
class Rule:
    name: str
    row_no: int | None
    text: str | None


def fetch_worksheets(sheet: DataFrame, worksheets: list[str] | tuple[str, ...],
                     names: tuple[str, ...] = REQUIRED_RULES) -> dict[str, dict[str, Rule]]:
    """Resolve the needed rules of some worksheets in one pass over the sheet.

    Only the required names are brought to the driver: at most
    ``len(worksheets) * len(names)`` short rows, however large the sheet.
    """
    live = (resolve_rule_sheet(sheet.where(F.col("worksheet").isin(*worksheets)
                                           & F.col("filter_name").isin(*names)))
            .collect())
    found: dict[str, dict[str, Rule]] = {ws: {} for ws in worksheets}
    for row in live:
        found[row["worksheet"]][row["filter_name"]] = Rule(
            row["filter_name"], row["row_no"], row["filter_value"])
    return {ws: {n: found[ws].get(n, Rule(n, None, None)) for n in names} for ws in worksheets}


def _empty_frame(spark, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def _analyse(frame: DataFrame, text: str) -> T.DataType:
    """Type of ``text`` as one expression over ``frame``; raises when unusable."""
    return frame.select(F.expr(text).alias("_rule")).schema["_rule"].dataType


LATERAL_ALIAS_CONF = "spark.sql.lateralColumnAlias.enableImplicitResolution"


def _analyse_stage(frame: DataFrame, texts: dict[str, str]) -> dict[str, T.DataType] | None:
    """Types of all of a stage's rules from one analysis, or None if any fails.

    Lateral alias resolution is switched off for the check, so a rule that
    reads a sibling of its own stage fails as it should.
    """
    conf = frame.sparkSession.conf
    before = conf.get(LATERAL_ALIAS_CONF, None)
    conf.set(LATERAL_ALIAS_CONF, "false")
    try:
        schema = frame.select(*[F.expr(t).alias(n) for n, t in texts.items()]).schema
        return {n: schema[n].dataType for n in texts}
    except (ParseException, AnalysisException):
        return None
    finally:
        if before is None:
            conf.unset(LATERAL_ALIAS_CONF)
        else:
            conf.set(LATERAL_ALIAS_CONF, before)


def check_worksheet(spark, rules: dict[str, Rule], base_schema: T.StructType,
                    stages=RULE_STAGES) -> list[tuple[str, int | None, str, str]]:
    """Status of each required rule: 'ok', 'missing' or 'invalid', with a reason.

    Each rule is analysed against what its stage can see: the joined
    columns and the rules of earlier stages, never a sibling of its own
    stage. A stage whose rules all analyse together costs one analysis; only
    a failing stage is analysed rule by rule to name the culprits.
    """
    out = []
    visible = T.StructType(list(base_schema.fields))
    for stage in stages:
        frame = _empty_frame(spark, visible)
        present = {n: rules[n].text for n in stage if rules[n].text is not None}
        types = _analyse_stage(frame, present) if present else {}
        produced = []
        for name in stage:
            rule = rules[name]
            if rule.text is None:
                out.append((name, None, "missing", "no row with this exact name"))
                produced.append(T.StructField(name, T.NullType()))
                continue
            if types is not None:
                dtype = types[name]
            else:
                try:
                    dtype = _analyse(frame, rule.text)
                except (ParseException, AnalysisException) as exc:
                    lines = [ln.strip() for ln in str(exc).splitlines() if ln.strip()]
                    reason = lines[0] if lines else type(exc).__name__
                    out.append((name, rule.row_no, "invalid", reason))
                    produced.append(T.StructField(name, T.NullType()))
                    continue
            out.append((name, rule.row_no, "ok", ""))
            produced.append(T.StructField(name, dtype))
        names = {f.name for f in produced}
        visible = T.StructType([f for f in visible.fields if f.name not in names] + produced)
    return out


def require_usable(spark, worksheet: str, rules: dict[str, Rule], base_schema: T.StructType) -> None:
    """Raise :class:`RuleError` naming every missing or invalid rule of a worksheet."""
    bad = [(n, status, why) for n, _, status, why in check_worksheet(spark, rules, base_schema)
           if status != "ok"]
    if bad:
        detail = "; ".join(f"{n} is {status} ({why})" for n, status, why in bad)
        raise RuleError(f"worksheet {worksheet!r}: {detail}")


def apply_rule_stages(df: DataFrame, rules: dict[str, Rule], stages=RULE_STAGES) -> DataFrame:
    """Add one column per rule, stage by stage (a rule named like an input
    column replaces it, as ``media_start_cnt`` does)."""
    for stage in stages:
        df = df.withColumns({name: F.expr(rules[name].text) for name in stage})
    return df
