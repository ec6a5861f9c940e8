"""Declarative description of a dimension load.

A ``TableSpec`` names the columns of a table, their Spark types, text
limits, the business key, how text is compared, the columns that decide
whether a matched row changed and the rules of derived columns.  The same spec
drives validation, the merge, the health checks and the data contract, so
documentation cannot drift from the load.  ``CUSTOMER`` and ``LOCATION`` are
two dimensions described this way.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column as Expression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.functions.derive import derive_columns
from dimloom.functions.text import norm_key

MONEY = T.DecimalType(18, 2)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    max_length: int | None = None


@dataclass(frozen=True)
class Derived:
    """A computed dimension column and the copied column it follows in the layout."""

    name: str
    dtype: T.DataType
    after: str


# Computes the derived columns from the load's as-of time and a function that gives a copied column by name.
Rules = Callable[[Expression, Callable[[str], Expression]], dict[str, Expression]]


@dataclass(frozen=True)
class TableSpec:
    """Source columns, keys, derivations and change-detection rules of one dimension load."""

    name: str
    source_columns: tuple[Column, ...]
    # One column, or several that identify a row together.
    key: str | tuple[str, ...]
    # Columns copied unchanged from staging into the dimension.
    copied: tuple[str, ...]
    # Copied columns whose change triggers an update in tracked mode.
    tracked: tuple[str, ...]
    surrogate_key: str
    derivations: tuple[Derived, ...]
    derive: Rules
    load_date: str = "load_date"
    required: tuple[str, ...] = ()
    defaults: dict = field(default_factory=dict)
    case_sensitive: bool = False
    # Columns by which dimension snapshots are laid out: the equality lookups they are built for.
    layout: tuple[str, ...] = ()
    # Turns the rows of a staged extract into source rows of this dimension; None if they are the same.
    source_rows: Callable[[DataFrame], DataFrame] | None = None

    @property
    def keys(self) -> tuple[str, ...]:
        return (self.key,) if isinstance(self.key, str) else self.key

    def match_key(self, ref: Callable[[str], Expression] = F.col) -> Expression:
        """The form of the business key that rows are matched by: text, or a struct if it has several columns."""
        parts = [norm_key(ref(k), self.case_sensitive).alias(k) for k in self.keys]
        return parts[0] if len(parts) == 1 else F.struct(*parts)

    @property
    def derived(self) -> tuple[str, ...]:
        return tuple(d.name for d in self.derivations)

    @property
    def source_names(self) -> list[str]:
        return [c.name for c in self.source_columns]

    @property
    def limits(self) -> dict[str, int]:
        return {c.name: c.max_length for c in self.source_columns if c.max_length}

    @property
    def types(self) -> dict[str, T.DataType]:
        return {c.name: c.dtype for c in self.source_columns}

    @property
    def non_key_copied(self) -> list[str]:
        return [c for c in self.copied if c not in self.keys]

    @property
    def dimension_columns(self) -> list[str]:
        """Dimension column order: surrogate key, copied and derived, load date."""
        out = [self.surrogate_key]
        for c in self.copied:
            out.append(c)
            out.extend(d.name for d in self.derivations if d.after == c)
        out.append(self.load_date)
        return out

    @property
    def source_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.source_columns])


S = T.StringType()

# Staging columns of the customer load in declared order, with the declared
# text limits (counted in UTF-16 code units).
CUSTOMER_SOURCE_COLUMNS = (
    Column("customer_id", S, 20),
    Column("first_name", S, 100),
    Column("last_name", S, 100),
    Column("email", S, 256),
    Column("phone", S, 50),
    Column("date_of_birth", T.DateType()),
    Column("gender", S, 10),
    Column("marital_status", S, 20),
    Column("address_line1", S, 256),
    Column("address_line2", S, 256),
    Column("city", S, 100),
    Column("state_province", S, 100),
    Column("postal_code", S, 20),
    Column("country", S, 100),
    Column("annual_income", MONEY),
    Column("total_purchase_amount", MONEY),
    Column("account_open_date", T.DateType()),
    Column("account_status", S, 20),
    Column("preferred_contact_method", S, 50),
    Column("last_modified_date", T.TimestampNTZType()),
)

# The 18 columns the dimension copies from staging, in dimension order.
CUSTOMER_COPIED = (
    "customer_id", "first_name", "last_name", "email", "phone", "date_of_birth",
    "gender", "marital_status", "address_line1", "address_line2", "city",
    "state_province", "postal_code", "country", "annual_income",
    "total_purchase_amount", "account_open_date", "account_status",
)

# Copied columns that trigger an update in tracked mode.  date_of_birth,
# address_line2, postal_code and account_open_date are overwritten on update
# but never trigger one.
CUSTOMER_TRACKED = (
    "first_name", "last_name", "email", "phone", "gender", "marital_status",
    "address_line1", "city", "state_province", "country", "annual_income",
    "total_purchase_amount", "account_status",
)

CUSTOMER = TableSpec(
    name="Customer",
    source_columns=CUSTOMER_SOURCE_COLUMNS,
    key="customer_id",
    copied=CUSTOMER_COPIED,
    tracked=CUSTOMER_TRACKED,
    surrogate_key="customer_key",
    derivations=(
        Derived("full_name", S, after="last_name"),
        Derived("age", T.IntegerType(), after="date_of_birth"),
        Derived("income_category", S, after="annual_income"),
        Derived("customer_segment", S, after="total_purchase_amount"),
        Derived("is_active", T.BooleanType(), after="account_status"),
    ),
    derive=derive_columns,
    required=("customer_id",),
    defaults={"last_modified_date": "load_time"},
    layout=("customer_segment", "is_active", "income_category"),
)


def customer_locations(customers: DataFrame) -> DataFrame:
    """One row per distinct place of an extract's customers, with their number and purchases; incomplete places are left out."""
    places = ("country", "state_province", "city")
    complete = customers.dropna(subset=list(places))
    return complete.groupBy(*[F.rtrim(c).alias(c) for c in places]).agg(
        F.count("*").alias("customers"),
        F.coalesce(F.sum("total_purchase_amount"), F.lit(0)).cast(T.DecimalType(28, 2)).alias("total_purchases"),
    )


LOCATION = TableSpec(
    name="Location",
    source_columns=(
        Column("country", S), Column("state_province", S), Column("city", S),
        Column("customers", T.LongType()), Column("total_purchases", T.DecimalType(28, 2)),
    ),
    key=("country", "state_province", "city"),
    copied=("country", "state_province", "city", "customers", "total_purchases"),
    tracked=("customers", "total_purchases"),
    surrogate_key="location_key",
    derivations=(Derived("location_name", S, after="city"),),
    derive=lambda as_of, ref=F.col: {"location_name": F.concat_ws(", ", ref("city"), ref("state_province"), ref("country"))},
    required=("country", "state_province", "city"),
    case_sensitive=True,
    source_rows=customer_locations,
)


def dimension_schema(spec: TableSpec = CUSTOMER) -> T.StructType:
    types = {
        **spec.types, **{d.name: d.dtype for d in spec.derivations},
        spec.surrogate_key: T.LongType(), spec.load_date: T.TimestampNTZType(),
    }
    return T.StructType([T.StructField(c, types[c], True) for c in spec.dimension_columns])
