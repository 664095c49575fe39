"""kpiflow: rule-driven, incremental video KPI reporting on Apache Spark.

Playback hits are filtered for unwanted traffic, joined to a video catalog,
given business-rule columns from a sheet of SQL expressions, and rolled up into
daily and monthly tables that can be reloaded safely. Reports, audits and
streaming variants are built on the same pipeline.
"""

__all__ = ["session"]
