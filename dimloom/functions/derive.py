"""Derived dimension columns: full name, age, income band, segment, active flag.

Each function returns a Column, so a caller can derive inside any select and
Catalyst keeps the whole derivation in one code-generated stage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimloom.functions.text import col

# Income band edges and labels: lower bounds are inclusive, negatives fall in
# the lowest band and NULL is Unknown.
INCOME_EDGES = (30000, 75000, 150000)
INCOME_LABELS = ("Low", "Medium", "High", "Very High")

# Purchase segment edges and labels, read the same way.
SEGMENT_EDGES = (1000, 10000, 50000)
SEGMENT_LABELS = ("Bronze", "Silver", "Gold", "Platinum")

UNKNOWN = "Unknown"


def full_name(first: str | Column, last: str | Column) -> Column:
    """Non-NULL parts joined by one space, then outer spaces trimmed; '' if both NULL."""
    return F.trim(F.concat_ws(" ", col(first), col(last)))


def age_years(dob: str | Column, as_of: str | Column) -> Column:
    """Completed years from ``dob`` to the date ``as_of``.

    A 29 February birthday counts as 28 February in common years, because
    ``add_months`` clamps to the month end.  NULL for a NULL or future date.
    """
    d, a = col(dob), F.to_date(col(as_of))
    n = F.year(a) - F.year(d)
    age = n - F.when(F.add_months(d, n * 12) > a, 1).otherwise(0)
    return F.when(d.isNull() | (d > a), F.lit(None)).otherwise(age).cast("int")


def band(c: str | Column, edges: Sequence[float], labels: Sequence[str], null_label: str = UNKNOWN) -> Column:
    """Label ``c`` by half-open bands ``[edge_i, edge_i+1)``; below the first edge is ``labels[0]``."""
    c = col(c)
    expr = F.when(c.isNull(), F.lit(null_label))
    for edge, label in zip(edges, labels):
        expr = expr.when(c < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[len(edges)]))


def income_category(amount: str | Column) -> Column:
    return band(amount, INCOME_EDGES, INCOME_LABELS)


def customer_segment(amount: str | Column) -> Column:
    return band(amount, SEGMENT_EDGES, SEGMENT_LABELS)


def is_active(status: str | Column) -> Column:
    """True when the upper-cased status without trailing spaces is ACTIVE; never NULL."""
    return F.coalesce(F.upper(F.rtrim(col(status))) == F.lit("ACTIVE"), F.lit(False))


def derive_columns(as_of: str | Column, ref: Callable[[str], Column] = F.col) -> dict[str, Column]:
    """The five derived customer columns, computed from the copied columns that ``ref`` gives."""
    return {
        "full_name": full_name(ref("first_name"), ref("last_name")),
        "age": age_years(ref("date_of_birth"), as_of),
        "income_category": income_category(ref("annual_income")),
        "customer_segment": customer_segment(ref("total_purchase_amount")),
        "is_active": is_active(ref("account_status")),
    }
