"""The per-load type 1 merge on hand-built rows (customers made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest

from dimloom.operators.merge import scd1_merge
from dimloom.spec import CUSTOMER, dimension_schema

T1 = dt.datetime(2026, 3, 1, 2, 0)
T2 = dt.datetime(2026, 3, 8, 2, 0)


def src_row(cid, city="Paris", postal="75001", email="a@b.co", income="100.00", phone="555"):
    r = {c: None for c in CUSTOMER.source_names}
    r.update(customer_id=cid, first_name="Ann", last_name="Lee", city=city, postal_code=postal,
             email=email, annual_income=Decimal(income) if income is not None else None, phone=phone,
             account_status="Active")
    return tuple(r[c] for c in CUSTOMER.source_names)


def frame(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER.source_schema)


@pytest.fixture
def first_load(spark):
    empty = spark.createDataFrame([], dimension_schema())
    src = frame(spark, [src_row("C1"), src_row("C2", income=None, email=None), src_row("C3")])
    res = scd1_merge(empty, src, T1)
    return spark.createDataFrame(res.dimension.collect(), dimension_schema())


def by_id(df):
    return {r["customer_id"]: r for r in df.collect()}


def test_first_load_inserts_with_ranked_keys(spark, first_load):
    got = by_id(first_load)
    assert {k: v["customer_key"] for k, v in got.items()} == {"C1": 1, "C2": 2, "C3": 3}
    assert all(v["load_date"] == T1 for v in got.values())


def test_second_load_rules(spark, first_load):
    src = frame(spark, [
        src_row("C1", postal="99999"),                  # untracked column only: unchanged
        src_row("c2 ", income="0.00", email=""),        # NULL to 0 and '' after key normalisation: unchanged
        src_row("C3", city="Moved", postal="99999"),   # tracked change: update, both written
        src_row("C0"),                                  # new key
    ])
    res = scd1_merge(first_load, src, T2)
    got = by_id(res.dimension)
    assert got["C1"]["postal_code"] == "75001" and got["C1"]["load_date"] == T1
    assert got["C2"]["annual_income"] is None and got["C2"]["income_category"] == "Unknown"
    assert got["C3"]["city"] == "Moved" and got["C3"]["postal_code"] == "99999"
    assert got["C3"]["customer_key"] == 3 and got["C3"]["load_date"] == T2
    assert got["C0"]["customer_key"] == 4
    counts = res.counts().first()
    assert (counts["inserts"], counts["updates"], counts["label"]) == (1, 1, "Inserts: 1, Updates: 1")


def test_repeating_a_load_changes_nothing(spark, first_load):
    src = frame(spark, [src_row("C1"), src_row("C2", income=None, email=None), src_row("C3")])
    res = scd1_merge(first_load, src, T2)
    assert res.dimension.exceptAll(first_load).count() == 0
    assert res.counts().first()["total"] == 0


def test_empty_source_retains_everything(spark, first_load):
    res = scd1_merge(first_load, frame(spark, []), T2)
    assert res.dimension.count() == 3
    c = res.counts().first()
    assert (c["inserts"], c["updates"], c["label"]) == (0, 0, "Inserts: 0, Updates: 0")


def test_exact_mode_rewrites_on_any_difference(spark, first_load):
    src = frame(spark, [src_row("C1", postal="99999")])
    res = scd1_merge(first_load, src, T2, mode="exact")
    assert by_id(res.dimension)["C1"]["postal_code"] == "99999"
