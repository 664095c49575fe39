"""Joins of facts to dimensions and dated snapshots.

Spark broadcasts a dimension whose size in bytes is below its threshold; beyond
it the join shuffles on the key. A large catalog is then hashed instead of
sorted: a key with a large share of all hits is streamed past it, where a sort
would hold all of these hits in one task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiflow.functions.dates import local_date


def left_join_dimension(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Left outer equi-join; NULL keys never match and every match yields a row."""
    return fact.join(dim, fact[fact_key] == dim[dim_key], "left")


CATALOG_KEY = "_catalog_guid"
#: Catalogs of more rows are too large to broadcast.
LARGE_CATALOG = 100_000


def catalog_side(catalog: DataFrame) -> DataFrame:
    """Catalog columns as the rules see them, with the New York air date."""
    return (catalog
            .withColumnRenamed("video_guid", CATALOG_KEY)
            .withColumn("air_date_et", local_date("air_ts_utc")))


def attach_catalog(hits: DataFrame, catalog: DataFrame, keep_match_flag: bool = False) -> DataFrame:
    """Attach catalog attributes to every hit by ``video_guid``.

    Hits that match nothing keep NULL catalog columns; a key with two catalog
    rows yields two rows. The hit's own ``video_guid`` is kept.
    """
    side = catalog_side(catalog)
    if catalog.count() > LARGE_CATALOG:
        side = side.hint("shuffle_hash")
    joined = left_join_dimension(hits, side, "video_guid", CATALOG_KEY)
    if keep_match_flag:
        joined = joined.withColumn("matched", F.col(CATALOG_KEY).isNotNull())
    return joined.drop(CATALOG_KEY)
