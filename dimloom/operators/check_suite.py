"""Health checks declared as data: a caller adds a check without changing this library.

A check counts something in a table with an aggregate expression and says what
it expects. All checks of one table are taken in a single aggregation, so a
suite costs one scan for each table, whatever the number of checks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT = "check_number int, check_category string, check_name string, severity string, expected bigint, observed bigint, passed boolean"
SEVERITIES = ("Critical", "High", "Medium", "Low")


@dataclass(frozen=True)
class Check:
    """``measure`` is a SQL aggregate over ``table`` that gives a whole number."""

    number: int
    category: str
    name: str
    severity: str
    table: str
    measure: str
    expected: int = 0

    def __post_init__(self) -> None:
        if self.severity not in SEVERITIES:
            raise ValueError(f"check {self.name}: severity must be one of {', '.join(SEVERITIES)}")


def count_where(condition: str) -> str:
    """A measure: rows for which ``condition`` holds."""
    return f"count_if({condition})"


def _observe(table: DataFrame, checks: Sequence[Check]) -> dict[int, int | None]:
    """What each check counts; None for one that cannot be evaluated, by its expression or by the rows it meets."""
    measures = [F.expr(c.measure).cast("bigint").alias(str(at)) for at, c in enumerate(checks)]
    try:
        return dict(zip((c.number for c in checks), table.agg(*measures).first()))
    except PySparkException:
        if len(checks) == 1:
            return {checks[0].number: None}
    # Halving finds the faulty ones in few scans, and the others still share theirs.
    middle = len(checks) // 2
    return _observe(table, checks[:middle]) | _observe(table, checks[middle:])


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One report row for each check; ``passed`` means observed = expected.

    A check of an unknown table or column, or whose expression fails, has
    observed NULL and has not passed; the others still run.
    """
    if len({c.number for c in checks}) < len(checks):
        raise ValueError("check numbers must differ")
    observed: dict[int, int | None] = {}
    for name in sorted({c.table for c in checks} & set(tables)):
        observed |= _observe(tables[name], [c for c in checks if c.table == name])
    rows = [
        (c.number, c.category, c.name, c.severity, c.expected, observed.get(c.number), observed.get(c.number) == c.expected)
        for c in checks
    ]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(rows, REPORT)
