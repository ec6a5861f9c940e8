"""Text expressions: key normalisation and length checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_key(c: str | Column, case_sensitive: bool = False) -> Column:
    """Business-key form used for matching: trailing spaces removed, lower-cased.

    Leading spaces are kept, so ' A' and 'A' stay different keys.
    """
    k = F.rtrim(col(c))
    return k if case_sensitive else F.lower(k)


def utf16_length(c: str | Column) -> Column:
    """Length in UTF-16 code units: a character outside the basic plane counts two."""
    return (F.octet_length(F.encode(col(c), "UTF-16LE")) / 2).cast("int")



def longer_than(c: str | Column, limit: int) -> Column:
    """``utf16_length(c) > limit``, encoding only values whose code-point length cannot decide.

    A UTF-16 length lies between the number of code points and twice it, so
    most values are settled by ``length`` alone.
    """
    n = F.length(col(c))
    return (
        F.when(n > F.lit(limit), F.lit(True))
        .when(n * 2 <= F.lit(limit), F.lit(False))
        .otherwise(utf16_length(c) > F.lit(limit))
    )
