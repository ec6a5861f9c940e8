"""The refresh reads each extract once, takes corrections, logs unreadable sources and loads other dimensions."""

import datetime as dt
from decimal import Decimal

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from dimloom.jobs import refresh as jobs
from dimloom.operators.runlog import run_log
from dimloom.plans.extracts import ExtractHistory
from dimloom.plans.refresh import DimensionRefresh
from dimloom.sources.tables import read_table
from dimloom.spec import CUSTOMER
from dimloom.workspace import new_work_dir

T1 = dt.datetime(2026, 3, 1, 2, 0)


def extract(spark, ids, number=1, **values):
    """Customers made up for the test, as one extract."""
    rows = [{**dict.fromkeys(CUSTOMER.source_names), "customer_id": i, **values} for i in ids]
    frame = spark.createDataFrame([tuple(r[c] for c in CUSTOMER.source_names) for r in rows], CUSTOMER.source_schema)
    return frame.select(F.lit(number).alias("extract_id"), F.lit(T1.isoformat()).cast("timestamp_ntz").alias("extracted_at"), "*")


def failed_steps(refresh):
    return run_log(refresh.log.events()).where("status = 'Failed'").count()


def test_a_corrected_extract_is_loaded_and_an_unchanged_one_is_not_tried_again(spark):
    root = new_work_dir(spark, "test-corrections")
    bad = extract(spark, ["A", "a ", "B"])
    first = DimensionRefresh(spark, root)
    assert [r.violations for r in first.refresh(bad)] == [["duplicate_key"]]
    assert first.current_dimension().count() == 0 and first.staging.snapshots() == []

    again = DimensionRefresh(spark, root)
    failed = failed_steps(again)
    assert failed == 3 and again.refresh(bad.orderBy(F.desc("customer_id"))) == [] and failed_steps(again) == failed

    done = DimensionRefresh(spark, root)
    assert [r.accepted for r in done.refresh(extract(spark, ["A", "B"]))] == [True]
    assert {r["customer_id"]: r["customer_key"] for r in done.current_dimension().collect()} == {"A": 1, "B": 2}
    assert done.refresh(extract(spark, ["A", "B"])) == []


def test_a_moved_value_changes_the_fingerprint(spark):
    refresh = DimensionRefresh(spark, new_work_dir(spark, "test-fingerprint"))
    prints = {refresh._fingerprint(extract(spark, ["A"], **{c: "x"})) for c in ("first_name", "last_name", "email")}
    assert len(prints) == 3


def test_an_extract_is_read_once(spark):
    reads = spark.sparkContext.accumulator(0)
    source = extract(spark, ["A", "B", "C"])
    schema = source.schema

    def counted(rows):
        for batch in rows:
            reads.add(batch.num_rows)
            yield batch

    refresh = DimensionRefresh(spark, new_work_dir(spark, "test-one-read"))
    refresh.refresh_extracts(lambda: [(1, T1)], lambda _: source.mapInArrow(counted, schema))
    assert reads.value == 3 and refresh.current_dimension().count() == 3


@pytest.mark.parametrize("broken", ["list", "read"])
def test_an_unreadable_source_is_logged_and_changes_nothing(spark, broken):
    refresh = DimensionRefresh(spark, new_work_dir(spark, "test-unreadable"))
    refresh.refresh(extract(spark, ["A"]))

    def fail(*_):
        raise ConnectionError("no route to the made-up database")

    with pytest.raises(ConnectionError):
        refresh.refresh_extracts(fail if broken == "list" else lambda: [(2, T1)], fail)
    errors = run_log(refresh.log.events()).where("status = 'Failed'").select("error_message").distinct().collect()
    assert [r[0] for r in errors] == ["no route to the made-up database"]
    assert refresh.staging.latest().last_batch == 1 and refresh.current_dimension().count() == 1


def fold_locations(spark, scale):
    """The location dimension worked out load by load in plain Python."""
    snapshots = read_table(spark, data_dir(scale), "crm_snapshots")
    dimension = {}
    for load in ExtractHistory(snapshots).loads:
        found = {}
        for r in snapshots.where(F.col("extract_id") == load.batch_id).collect():
            place = (r["country"], r["state_province"], r["city"])
            if None not in place:
                place = tuple(p.rstrip(" ") for p in place)
                count, total = found.get(place, (0, Decimal(0)))
                found[place] = (count + 1, total + (r["total_purchase_amount"] or 0))
        highest = len(dimension)
        for rank, place in enumerate(sorted(found.keys() - dimension.keys(), key=lambda p: [x.encode() for x in p]), highest + 1):
            dimension[place] = (rank, *found[place], load.as_of)
        for place in found.keys() & dimension.keys():
            if dimension[place][1:3] != found[place]:
                dimension[place] = (dimension[place][0], *found[place], load.as_of)
    country, state, city = range(3)
    return {(d[0], *p, f"{p[city]}, {p[state]}, {p[country]}", *d[1:]) for p, d in dimension.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_locations_load_like_customers(spark, scale):
    got = jobs.refresh_location_dimension(spark, data_dir(scale))
    assert {tuple(r) for r in got.collect()} == fold_locations(spark, scale)


def test_case_tells_locations_apart(spark):
    refresh = DimensionRefresh(spark, new_work_dir(spark, "test-case"), jobs.LOCATION, staged=CUSTOMER)
    parts = [extract(spark, [i], city=c, country="DE", state_province="BE") for i, c in enumerate(["Berlin", "berlin", "Berlin "])]
    refresh.refresh(parts[0].union(parts[1]).union(parts[2]).withColumn("customer_id", F.monotonically_increasing_id().cast("string")))
    assert sorted((r["city"], r["customers"]) for r in refresh.current_dimension().collect()) == [("Berlin", 2), ("berlin", 1)]
