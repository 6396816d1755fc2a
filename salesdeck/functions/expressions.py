"""Column expressions shared by the datasets and KPIs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation under which business texts (customer types, division names) are
# compared: case- and accent-insensitive, as the operational database does.
TEXT_COLLATION = "UNICODE_CI_AI"

# Division names that make a sale an experience-type sale.
EXPERIENCE_DIVISIONS = ("Experiencias", "Eventos")
EXPERIENCE_LABEL = "Experiencias"
PRODUCT_LABEL = "Productos"

# Company that owns each branch.
COMPANY_BY_BRANCH = {1: "AVN", 2: "ANQ"}

# Customer type excluded from the customer datasets.
SALON_TYPE = "salon"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column, last: str | Column) -> Column:
    """``first || ' ' || last``; NULL when either part is NULL (unlike ``concat_ws``)."""
    return F.concat(col_of(first), F.lit(" "), col_of(last))


def folded(c: str | Column) -> Column:
    """The text under the case- and accent-insensitive collation, for comparisons only."""
    return F.collate(col_of(c), TEXT_COLLATION)


def text_in(c: str | Column, values: Iterable[str]) -> Column:
    """Case- and accent-insensitive membership test; NULL input gives NULL."""
    f = folded(c)
    cond = None
    for v in values:
        term = f == F.lit(v)
        cond = term if cond is None else (cond | term)
    return cond


def text_differs(c: str | Column, value: str) -> Column:
    """Case- and accent-insensitive ``<>``; NULL input gives NULL, so such rows drop."""
    return folded(c) != F.lit(value)


def sale_type(is_experience: str | Column) -> Column:
    """Experience-type when the flag is true, product-type otherwise (NULL included)."""
    return F.when(F.coalesce(col_of(is_experience), F.lit(False)), F.lit(EXPERIENCE_LABEL)).otherwise(
        F.lit(PRODUCT_LABEL)
    )


def company(branch: str | Column, mapping: dict[int, str] = COMPANY_BY_BRANCH) -> Column:
    """Company of a branch; NULL for branches outside the mapping."""
    expr = None
    for key, label in mapping.items():
        expr = (F.when(col_of(branch) == key, F.lit(label))) if expr is None else expr.when(
            col_of(branch) == key, F.lit(label)
        )
    return expr


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _ts_literal(day: dt.date) -> Column:
    return F.lit(dt.datetime(day.year, day.month, day.day)).cast("timestamp_ntz")


def in_years(ts: str | Column, years: Iterable[int]) -> Column:
    """``year(ts) IN years`` written as half-open ranges, which reach the Parquet scan.

    ``year(ts) = y`` cannot be pushed to a file scan; ``ts >= Jan 1 AND ts <
    next Jan 1`` can, and it prunes row groups by their min/max statistics.
    """
    c = col_of(ts)
    cond = None
    for y in sorted(set(years)):
        term = (c >= _ts_literal(dt.date(y, 1, 1))) & (c < _ts_literal(dt.date(y + 1, 1, 1)))
        cond = term if cond is None else (cond | term)
    return cond


def in_range(ts: str | Column, start, end) -> Column:
    """``start <= ts < end`` on a timestamp column with date bounds."""
    c = col_of(ts)
    return (c >= _ts_literal(_as_date(start))) & (c < _ts_literal(_as_date(end)))


def after_date(ts: str | Column, after) -> Column:
    """``date(ts) > after``, written as ``ts >= after + 1 day`` so it is pushed down."""
    return col_of(ts) >= _ts_literal(_as_date(after) + dt.timedelta(days=1))


def month_start(ts: str | Column) -> Column:
    return F.trunc(F.to_date(col_of(ts)), "month")


def week_start(ts: str | Column) -> Column:
    """Monday of the week holding the date (ISO weeks start on Monday)."""
    return F.trunc(F.to_date(col_of(ts)), "week")


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; NULL when the denominator is zero or NULL."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def change(current: str | Column, previous: str | Column) -> Column:
    """Relative change ``(current - previous) / previous``; NULL when previous is 0 or NULL."""
    cur = col_of(current).cast("double")
    prev = col_of(previous).cast("double")
    return F.when(prev != 0, (cur - prev) / prev)


def nulls_last(c: str | Column) -> list[Column]:
    """Sort key pieces that order a value ascending with NULLs after every value.

    Used inside ``min(struct(...))``: struct comparison puts NULL fields
    first, so each field is preceded by its is-NULL flag.
    """
    c = col_of(c)
    return [c.isNull(), c]
