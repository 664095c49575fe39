"""Parsing of hand-typed sheet values: dates, month labels and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MONTH_LABEL_PATTERN = r"^([0-9]{4})-([0-9]{1,2})$"
DIGITS_PATTERN = r"^[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date_or_null(text) -> Column:
    """Date of a trimmed ``yyyy-mm-dd`` text that names a real calendar day, else NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def month_label_id(label) -> Column:
    """yyyymm id of a trimmed ``yyyy-m`` or ``yyyy-mm`` label with month 1-12, else NULL."""
    t = F.trim(_col(label))
    year = F.regexp_extract(t, MONTH_LABEL_PATTERN, 1)
    month = F.regexp_extract(t, MONTH_LABEL_PATTERN, 2)
    ok = t.rlike(MONTH_LABEL_PATTERN)
    m = month.try_cast("int")
    return F.when(ok & (m >= 1) & (m <= 12), (year.try_cast("int") * 100 + m).cast("int"))


def typed_count(text) -> Column:
    """Whole number typed with optional thousands commas (``1,234``), else NULL."""
    t = F.trim(F.regexp_replace(_col(text), ",", ""))
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast("bigint"))
