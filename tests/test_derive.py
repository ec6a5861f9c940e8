"""Derived columns on hand-built rows: the ten sample customers and the edge cases."""

import datetime as dt
from decimal import Decimal

from dimloom.functions import derive as D

AS_OF = dt.date(2026, 3, 27)

# (id, born, income, purchases, status) -> (age, income band, segment, active)
GOLDEN = [
    ("CUST-001", dt.date(1985, 3, 15), "85000.00", "12500.00", "Active", 41, "High", "Gold", True),
    ("CUST-002", dt.date(1990, 7, 22), "62000.00", "8300.50", "Active", 35, "Medium", "Silver", True),
    ("CUST-003", dt.date(1978, 11, 3), "120000.00", "55000.00", "Active", 47, "High", "Platinum", True),
    ("CUST-004", dt.date(1995, 2, 14), "28000.00", "450.75", "Active", 31, "Low", "Bronze", True),
    ("CUST-005", dt.date(1982, 9, 30), "95000.00", "23000.00", "Inactive", 43, "High", "Gold", False),
    ("CUST-006", dt.date(1988, 6, 18), "155000.00", "78000.00", "Active", 37, "Very High", "Platinum", True),
    ("CUST-007", dt.date(2001, 1, 5), "42000.00", "1200.00", "Active", 25, "Medium", "Silver", True),
    ("CUST-008", dt.date(1975, 12, 25), "73000.00", "9800.00", "Closed", 50, "Medium", "Silver", False),
    ("CUST-009", dt.date(1993, 4, 8), "58000.00", "3400.00", "Suspended", 32, "Medium", "Silver", False),
    ("CUST-010", dt.date(1970, 8, 19), "210000.00", "125000.00", "Active", 55, "Very High", "Platinum", True),
]


def test_golden_rows(spark):
    rows = [(g[0], g[1], Decimal(g[2]), Decimal(g[3]), g[4]) for g in GOLDEN]
    df = spark.createDataFrame(
        rows, "id string, dob date, income decimal(18,2), purchases decimal(18,2), status string"
    )
    out = df.select(
        "id",
        D.age_years("dob", D.F.lit(AS_OF)).alias("age"),
        D.income_category("income").alias("band"),
        D.customer_segment("purchases").alias("seg"),
        D.is_active("status").alias("active"),
    ).collect()
    got = {r["id"]: (r["age"], r["band"], r["seg"], r["active"]) for r in out}
    assert got == {g[0]: g[5:] for g in GOLDEN}


def test_full_name_edges(spark):
    df = spark.createDataFrame(
        [(None, None), ("A", None), (None, "B"), (" A ", " B "), ("", "B"), ("\tA", "B")], "f string, l string"
    )
    got = [r[0] for r in df.select(D.full_name("f", "l")).collect()]
    assert got == ["", "A", "B", "A   B", "B", "\tA B"]


def test_age_edges(spark):
    cases = [
        (dt.date(2000, 2, 29), dt.date(2026, 2, 27), 25),
        (dt.date(2000, 2, 29), dt.date(2026, 2, 28), 26),
        (dt.date(2000, 2, 29), dt.date(2028, 2, 28), 27),
        (dt.date(2026, 3, 27), dt.date(2026, 3, 27), 0),
        (dt.date(2026, 3, 28), dt.date(2026, 3, 27), None),
        (None, dt.date(2026, 3, 27), None),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "dob date, as_of date")
    got = [r[0] for r in df.select(D.age_years("dob", "as_of")).collect()]
    assert got == [c for _, _, c in cases]


def test_band_edges(spark):
    inc = [None, "-1", "29999.99", "30000", "75000", "150000"]
    seg = [None, "999.99", "1000", "10000", "50000", "0"]
    df = spark.createDataFrame(
        [(Decimal(a) if a else None, Decimal(b) if b else None) for a, b in zip(inc, seg)],
        "i decimal(18,2), s decimal(18,2)",
    )
    rows = df.select(D.income_category("i"), D.customer_segment("s")).collect()
    assert [r[0] for r in rows] == ["Unknown", "Low", "Low", "Medium", "High", "Very High"]
    assert [r[1] for r in rows] == ["Unknown", "Bronze", "Silver", "Gold", "Platinum", "Bronze"]


def test_is_active_edges(spark):
    df = spark.createDataFrame([("active",), ("Active ",), (" Active",), (None,), ("Actve",)], "s string")
    assert [r[0] for r in df.select(D.is_active("s")).collect()] == [True, True, False, False, False]


def test_utf16_length_counts_astral_characters_twice(spark):
    from dimloom.functions.text import utf16_length

    df = spark.createDataFrame([("abc",), ("a\U0001F600",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(utf16_length("s")).collect()] == [3, 3, 0, None]


def test_longer_than_matches_utf16_length(spark):
    from dimloom.functions.text import longer_than, utf16_length

    # Made-up strings around a limit of 4: plain, astral and mixed.
    values = ["abcd", "abcde", "\U0001F600\U0001F600", "a\U0001F600\U0001F600", "ab", "\U0001F600a", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(longer_than("s", 4).alias("a"), (utf16_length("s") > 4).alias("b")).collect()
    assert [r["a"] for r in rows] == [r["b"] for r in rows]
