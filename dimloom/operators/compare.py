"""Change detection between a stored dimension row and a source row.

Tracked mode compares only the tracked columns, text as lower-cased with
trailing spaces removed and NULL as '', money with NULL as 0: case, trailing
spaces, NULL versus '' and NULL versus 0 are no change.  Exact mode compares
all non-key copied columns, NULL equal only to NULL.  Both are equalities of
a fixed normal form, so "differs from the last written row" equals "differs
from the previous matching row": that is what lets a whole history replay in
one window pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.functions.text import norm_key
from dimloom.spec import CUSTOMER, TableSpec

TRACKED = "tracked"
EXACT = "exact"


def _normal_form(c: Column, dtype: T.DataType, case_sensitive: bool) -> Column:
    if isinstance(dtype, T.StringType):
        return F.coalesce(norm_key(c, case_sensitive), F.lit(""))
    if isinstance(dtype, T.DecimalType):
        return F.coalesce(c, F.lit(0).cast(dtype))
    return c


def comparison_struct(
    spec: TableSpec = CUSTOMER,
    mode: str = TRACKED,
    ref: Callable[[str], Column] = F.col,
    case_sensitive: bool = False,
) -> Column:
    """A struct whose equality is the mode's notion of "unchanged"."""
    if mode == TRACKED:
        return F.struct(*[
            _normal_form(ref(c), spec.types[c], case_sensitive).alias(c) for c in spec.tracked
        ])
    if mode == EXACT:
        return F.struct(*[ref(c).alias(c) for c in spec.non_key_copied])
    raise ValueError(f"unknown compare mode {mode!r}")


def differs(old: Column, new: Column, mode: str = TRACKED) -> Column:
    """True when two comparison structs differ; NULL-safe in exact mode."""
    if mode == TRACKED:
        return old != new
    return ~old.eqNullSafe(new)


def row_changed(
    spec: TableSpec = CUSTOMER,
    mode: str = TRACKED,
    old: Callable[[str], Column] = lambda c: F.col(f"d.{c}"),
    new: Callable[[str], Column] = lambda c: F.col(f"s.{c}"),
    case_sensitive: bool = False,
) -> Column:
    """Predicate: the source row counts as changed against the stored row."""
    return differs(
        comparison_struct(spec, mode, old, case_sensitive),
        comparison_struct(spec, mode, new, case_sensitive),
        mode,
    )
