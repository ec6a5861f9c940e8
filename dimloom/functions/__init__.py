"""Column expressions shared by the operators (all built-in, code-generated)."""

from dimloom.functions.derive import (
    age_years,
    band,
    customer_segment,
    derive_columns,
    full_name,
    income_category,
    is_active,
)
from dimloom.functions.text import norm_key, utf16_length

__all__ = [
    "age_years",
    "band",
    "customer_segment",
    "derive_columns",
    "full_name",
    "income_category",
    "is_active",
    "norm_key",
    "utf16_length",
]
