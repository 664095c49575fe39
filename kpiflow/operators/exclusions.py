"""Unwanted-traffic exclusions for playback hits.

A hit is dropped when its partner code is on the deny list, when it comes from
the excluded report suite, or when its brand matches an excluded LIKE pattern
(``%`` any run, ``_`` exactly one character, case-sensitive). A NULL value never
causes a drop. The predicates are plain column expressions, so they run in
the scan stage right after the parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Partner codes whose traffic is not reported: five syndication portals and
# the placeholder '-'.
EXCLUDED_PARTNERS = (
    "portalone|syn", "newswire|syn", "searchco|syn", "clipshare|syn",
    "boxstream|syn", "-",
)
# Report suite whose traffic belongs to another market.
EXCLUDED_SUITE = "intl_suite_ca"
# Brand LIKE patterns of sites outside the report.
EXCLUDED_BRAND_PATTERNS = ("citynews_site_%", "%sports_site_%")


@dataclass(frozen=True)
class Exclusions:
    """Deny lists for the three exclusion rules."""

    partners: tuple[str, ...] = EXCLUDED_PARTNERS
    suite: str = EXCLUDED_SUITE
    brand_patterns: tuple[str, ...] = EXCLUDED_BRAND_PATTERNS

    def partner_hit(self) -> Column:
        return F.coalesce(F.col("partner_cd").isin(*self.partners), F.lit(False))

    def suite_hit(self) -> Column:
        return F.coalesce(F.col("report_suite") == F.lit(self.suite), F.lit(False))

    def brand_hit(self) -> Column:
        hit = F.lit(False)
        for pattern in self.brand_patterns:
            hit = hit | F.coalesce(F.col("brand_nm").like(pattern), F.lit(False))
        return hit

    def keep(self) -> Column:
        """True for wanted traffic; NULL columns never exclude."""
        return ~(self.partner_hit() | self.suite_hit() | self.brand_hit())

    def reason(self) -> Column:
        """First rule that drops the hit ('partner', 'suite', 'brand'), else 'kept'."""
        return (F.when(self.partner_hit(), F.lit("partner"))
                .when(self.suite_hit(), F.lit("suite"))
                .when(self.brand_hit(), F.lit("brand"))
                .otherwise(F.lit("kept")))


DEFAULT_EXCLUSIONS = Exclusions()


def drop_unwanted_traffic(hits: DataFrame, exclusions: Exclusions = DEFAULT_EXCLUSIONS) -> DataFrame:
    """Keep only wanted traffic; repeated hits stay repeated."""
    return hits.where(exclusions.keep())
