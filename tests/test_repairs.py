"""Withdrawn loads, catching up from the change log, fact keys and disproved claims, against row-by-row versions."""

import datetime as dt
import json
from collections import Counter

import brute
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from dimloom.jobs import refresh as jobs
from dimloom.operators.contract import disproved_claims
from dimloom.plans import repairs
from dimloom.plans.facts import FactTable
from dimloom.plans.refresh import DimensionRefresh
from dimloom.sources.tables import read_table
from dimloom.workspace import new_work_dir

AS_OF = dt.datetime(2026, 4, 2)


def by_key(dimension):
    return {brute.norm(r["customer_id"]): r.asDict() for r in dimension.collect()}


def batches(spark, scale="sf0.001"):
    return brute.snapshot_batches(read_table(spark, data_dir(scale), "crm_snapshots").toPandas())


def same_rows(got, want, keys):
    assert got.keys() == want.keys()
    for k, row in want.items():
        assert {c: got[k][c] for c in row if c != "customer_key"} == {c: v for c, v in row.items() if c != "customer_key"}
        assert got[k]["customer_key"] == keys[k]


def test_a_withdrawn_load_leaves_no_trace_but_the_keys(spark):
    history = batches(spark)
    refresh = DimensionRefresh(spark, new_work_dir(spark, "test-withdraw"))
    refresh.refresh(read_table(spark, data_dir("sf0.001"), "crm_snapshots"))
    keys = {k: r["customer_key"] for k, r in by_key(refresh.current_dimension()).items()}
    newest = history[-1][0]
    for gone in (history[1][0], newest):
        repairs.withdraw_load(refresh, gone)
        history = [b for b in history if b[0] != gone]
        same_rows(by_key(refresh.current_dimension()), brute.fold(history)[0], keys)
    snapshots = len(refresh.dimension.snapshots())
    repairs.withdraw_load(refresh, newest)
    # Neither a restart nor a reload of staging brings the newest extract back, not even after one another.
    for _ in range(2):
        again = DimensionRefresh(spark, refresh.root)
        assert again.refresh(read_table(spark, data_dir("sf0.001"), "crm_snapshots")) == []
        assert len(again.dimension.snapshots()) == snapshots
        again.run(None, skip_extract=True, skip_unchanged_write=False)
        snapshots += 1
        same_rows(by_key(again.current_dimension()), brute.fold(history)[0], keys)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_newer_images_of_the_change_log_are_merged_once(spark, scale):
    history, folder = batches(spark, scale), data_dir(scale)
    refresh = DimensionRefresh(spark, new_work_dir(spark, "test-catch-up"))
    refresh.refresh(read_table(spark, folder, "crm_snapshots"))
    before = by_key(refresh.current_dimension())
    extracted = {brute.norm(r["customer_id"]): r["last_modified_date"] for _, _, rows in history for r in rows}
    changes = read_table(spark, folder, "crm_changes")
    newest = {}
    for r in sorted((r.asDict() for r in changes.collect()), key=lambda r: r["received_at"], reverse=True):
        k = brute.norm(r["customer_id"])
        if k is None or any(r[c] is not None and brute.u16(r[c]) > n for c, n in brute.LIMITS.items()):
            continue
        rank = (r["last_modified_date"] or dt.datetime.min, r["change_id"])
        if k not in newest or rank >= newest[k][0]:
            newest[k] = rank, r
    due = [r for k, ((time, _), r) in newest.items() if k not in extracted or time > (extracted[k] or dt.datetime.min)]
    want = brute.fold([*history, (99, AS_OF, due)])[0]
    first = repairs.catch_up_from_changes(refresh, changes, AS_OF)
    got = by_key(refresh.current_dimension())
    same_rows(got, want, {k: r["customer_key"] for k, r in want.items()})
    assert sum(first) > 0 and all(got[k]["customer_key"] == r["customer_key"] for k, r in before.items())
    assert repairs.catch_up_from_changes(refresh, changes.repartition(3), AS_OF) == (0, 0)
    assert by_key(refresh.current_dimension()) == got


def test_facts_get_their_key_when_the_customer_arrives(spark):
    def customers(*rows):
        return spark.createDataFrame(rows, "customer_id string, customer_key bigint")

    facts = spark.createDataFrame([(i, c) for i, c in enumerate(["A", "a ", "B", None, "C"] + ["B"] * 20)], "fact bigint, customer_id string")
    table = FactTable(spark, new_work_dir(spark, "test-facts"), facts.schema, "fact")
    assert table.load(customers(), facts) == 25
    assert table.load(customers(("a", 1))) == 25
    # Loaded again, with one new fact; the other customer has come.
    more = facts.union(spark.createDataFrame([(50, "a")], facts.schema))
    assert table.load(customers(("A", 1), ("b", 2)), more) == 24
    keys = {"a": 1, "b": 2}
    want = Counter((r["fact"], r["customer_id"], keys.get(brute.norm(r["customer_id"]))) for r in more.collect())
    assert Counter((r["fact"], r["customer_id"], r["customer_key"]) for r in table.rows().collect()) == want
    table.load(customers(("A", 1), ("b", 2), ("c", 3)))
    assert table.load(customers(("A", 1), ("b", 2), ("c", 3)), more) == 1
    assert table.rows().count() == 26 and table.rows().where("customer_key is null").count() == 1


def test_claims_are_held_against_the_rows(spark):
    rows = spark.createDataFrame([(1, "x", None), (2, "x", None), (3, None, None), (4, "y", "z")], "row_id int, city string, zip_code string")
    # Column records made up for the test, with keys and answers in several spellings.
    records = [
        {"Column Name": "CITY", "Nullable": False, "isUnique": "YES", "PRIMARY_KEY": "yes"}, {"column_name": "row id", "nullable": "no", "is_unique": True},
        {"column_name": "zipcode", "nullable": "No", "NULLABLE": "yes", "is_unique": "true", "primary_key": None}, {"column_name": "other", "nullable": False},
        {"column_name": "city", "nullable": "maybe", "is_unique": False}, "city",
    ]
    elements = spark.createDataFrame([(7, i, json.dumps(r)) for i, r in enumerate(records)], "reply_id bigint, position int, element string")
    got = {tuple(r) for r in disproved_claims(elements, rows).collect()}
    assert got == {(7, 0, "not_null", "city", 1), (7, 0, "unique", "city", 2), (7, 0, "primary_key", "city", 3), (7, 2, "not_null", "zip_code", 3)}
    assert disproved_claims(elements, rows.where(F.lit(False))).count() == 0


def test_too_few_extracts_withdraw_nothing(spark):
    assert jobs.withdraw_load(spark, data_dir("odd")).count() == 0
