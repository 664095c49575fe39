"""Rule-sheet validation and worksheet comparison on the shipped sheet."""

from table_compare import data_root

from kpiflow.operators.rules import REQUIRED_RULES
from kpiflow.plans import reports, rulesheet


def test_validation_flags_the_scratch_sheet_only(spark):
    src = f"{data_root()}/sf0.001"
    got = {(r["worksheet"], r["filter_name"]): (r["row_no"], r["status"])
           for r in rulesheet.validate_rule_sheet(spark, src).collect()}
    sheets = {ws for ws, _ in got}
    assert {"warehouse_main", "site_feed", "ott_feed", "all_feeds", "scratch"} <= sheets
    assert len(got) == len(sheets) * len(REQUIRED_RULES)
    for (ws, name), (row_no, status) in got.items():
        if ws == "scratch":
            assert status == ("invalid" if name == "watch_sec" else "missing")
            assert (row_no is None) == (status == "missing")
        else:
            assert status == "ok", (ws, name)
    # The live row is the lowest row_no of the exact name ('daypart ' with a
    # trailing space is a different name and does not count).
    assert got[("warehouse_main", "daypart")][0] == 20
    assert got[("warehouse_main", "watch_ad_sec")][0] == 3


def test_rule_change_impact_tracks_the_lower_watch_cap(spark):
    src = f"{data_root()}/sf0.01"
    rows = reports.rule_change_impact(spark, src).collect()
    assert rows and all(r["streams_a"] == r["streams_b"] for r in rows)
    for r in rows:
        if r["watch_min_a"] is not None:
            assert r["watch_min_b"] <= r["watch_min_a"] + 1e-9
            assert abs(r["watch_min_diff"] - (r["watch_min_b"] - r["watch_min_a"])) < 1e-9
    assert any(r["watch_min_diff"] < 0 for r in rows)


def test_sheet_diff_lists_only_changed_rules(spark):
    src = f"{data_root()}/sf0.001"
    got = {r["filter_name"]: r["change"] for r in rulesheet.rule_sheet_diff(spark, src).collect()}
    assert got.get("watch_sec") == "changed"
    assert all(v in ("added", "removed", "changed") for v in got.values())
    assert "region" not in got
