"""Reports and jobs over histories, change logs and documents, against plain-Python versions or hand-built rows."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

import brute
from dimloom.functions.text import norm_key
from dimloom.jobs import changelog, contract, customer
from dimloom.operators import documents as DOC
from dimloom.operators.changes import late_image_effect
from dimloom.operators.runlog import run_log
from dimloom.plans.incremental import run_incremental, split_quarantine
from dimloom.plans.runlog_writer import RunLogWriter
from dimloom.sources.snapshots import SnapshotStore
from dimloom.sources.tables import read_table
from dimloom.spec import CUSTOMER, dimension_schema
from dimloom.workspace import new_work_dir


def test_history_has_a_version_for_every_written_row(spark):
    batches = brute.snapshot_batches(read_table(spark, data_dir("sf0.001"), "crm_snapshots").toPandas())
    want, before = defaultdict(list), {}
    for at, (extract_id, *_) in enumerate(batches):
        now, log = brute.fold(batches[:at + 1])
        for key, action in log[-1][1].items():
            if action in ("INSERT", "UPDATE"):
                old = before.get(key)
                changed = old and sorted(c for c in CUSTOMER.non_key_copied if old[c] != now[key][c])
                want[key].append((extract_id, changed, now[key]["load_date"], now[key]["city"]))
        before = now
    got = defaultdict(list)
    for r in sorted(customer.dimension_history_by_key(spark, data_dir("sf0.001")).collect(), key=lambda r: r["version"]):
        got[brute.norm(r["customer_id"])].append(r)
    assert {k: [(r["extract_id"], r["changed"], r["load_date"], r["city"]) for r in v] for k, v in got.items()} == want
    for versions in got.values():
        assert [r["version"] for r in versions] == list(range(1, len(versions) + 1)) and len({r["customer_key"] for r in versions}) == 1
        assert [r["replaced_by"] for r in versions] == [*[r["extract_id"] for r in versions[1:]], None]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_late_images_are_counted_as_the_upsert_drops_them(spark, scale):
    valid, _ = split_quarantine(read_table(spark, data_dir(scale), "crm_changes"))
    rows = [(r["day"], r["k"], r["change_id"], r["last_modified_date"] or dt.datetime.min) for r in valid.select(
        F.to_date("received_at").alias("day"), norm_key("customer_id").alias("k"), "change_id", "last_modified_date").distinct().collect()]
    first, newest = {}, defaultdict(dict)
    for day, key, change, date in rows:
        first[change] = min(day, first.get(change, day))
        newest[key][day] = max(date, newest[key].get(day, date))
    images, late, customers = defaultdict(set), defaultdict(set), defaultdict(lambda: defaultdict(list))
    for day, key, change, date in rows:
        if first[change] == day:
            stale = any(d < day and n >= date for d, n in newest[key].items())
            images[day].add(change)
            late[day] |= {change} if stale else set()
            customers[day][key].append(stale)
    want = {(d, len(images[d]), len(late[d]), sum(map(all, customers[d].values()))) for d in images}
    assert {tuple(r) for r in late_image_effect(valid).collect()} == want and any(w[2] for w in want)


def test_each_day_of_the_change_log_has_its_snapshot_and_log_entry(spark):
    changes, root = read_table(spark, data_dir("sf0.001"), "crm_changes"), new_work_dir(spark, "test-backfill")
    final = run_incremental(changes, root)
    batches = brute.change_batches(changes.toPandas())
    snapshots = SnapshotStore(spark, f"{root}/dimension", dimension_schema()).snapshots()
    assert [s.last_batch for s in snapshots] == [int(day.strftime("%Y%m%d")) for day, *_ in batches]
    store = SnapshotStore(spark, f"{root}/dimension", dimension_schema())
    for at in (0, len(batches) // 2, len(batches) - 1):
        want, _ = brute.fold(batches[:at + 1])
        got = {brute.norm(r["customer_id"]): (r["city"], r["load_date"]) for r in store.read(snapshots[at]).collect()}
        assert got == {k: (v["city"], v["load_date"]) for k, v in want.items()} and snapshots[at].rows == len(want)
    assert final.count() == snapshots[-1].rows
    _, log = brute.fold(batches)
    labels = [f"Inserts: {list(a.values()).count('INSERT')}, Updates: {list(a.values()).count('UPDATE')}" for _, a in log]
    assert [r["step_name"] for r in run_log(RunLogWriter(spark, f"{root}/run_log").events()).orderBy("log_id").collect()] == labels


def test_a_repeated_undated_image_changes_nothing(spark):
    """Made-up images of one customer: undated Paris, then Rome, then Paris delivered again."""
    empty = dict.fromkeys(CUSTOMER.source_names)
    images = [(i, dt.datetime(2026, 3, day), {**empty, "customer_id": "A", "city": city}) for i, day, city in ((1, 1, "Paris"), (2, 2, "Rome"), (1, 3, "Paris"))]
    schema = "change_id bigint, received_at timestamp_ntz, " + ", ".join(f"{c.name} {c.dtype.simpleString()}" for c in CUSTOMER.source_columns)
    changes = spark.createDataFrame([(i, at, *[row[c] for c in CUSTOMER.source_names]) for i, at, row in images], schema)
    final = run_incremental(changes, new_work_dir(spark, "test-undated"))
    assert [r["city"] for r in final.collect()] == ["Paris"]


def test_running_profile_stays_close_to_exact_counts(spark):
    snapshots = read_table(spark, data_dir("sf0.01"), "crm_snapshots")
    got = {(r["extract_id"], r["column_name"]): r for r in contract.running_column_profile(spark, data_dir("sf0.01")).collect()}
    for extract_id in (1, 3, 4):
        rows = snapshots.where(F.col("extract_id") <= extract_id)
        exact = rows.agg(F.count("*"), *[F.struct(F.count_distinct(c), F.count_if(F.col(c).isNull())) for c in CUSTOMER.source_names]).first()
        for column, (distinct, missing) in zip(CUSTOMER.source_names, exact[1:]):
            found = got[extract_id, column]
            assert (found["row_count"], found["null_count"]) == (exact[0], missing)
            assert abs(found["distinct_estimate"] - distinct) <= (0 if distinct <= 100 else 0.05 * distinct), column


# Made-up generator replies: (reply_id, file_id, day, reply).
REPLIES = [
    (1, 1, 1, {"mapping": [{"target_column": "old"}]}),
    (2, 1, 5, {"mapping": [{"Mapping Number": 7, "sourceColumn": "a", "TARGET_COLUMN": "b", "mapping_type": None, "mappingRule": "x|y"}, "text", {"#": True}]}),
    (3, 2, 2, [1]),
    (3, 2, 2, [1]),
    (4, 3, 3, {"mapping": {}}),
    (5, 3, 9, "not JSON inside"),
]


def unwrapped(spark):
    rows = [(i, f, dt.datetime(2026, 3, day), json.dumps(reply)) for i, f, day, reply in REPLIES]
    return DOC.unwrap_json_envelope(spark.createDataFrame(rows, "reply_id bigint, file_id bigint, requested_at timestamp_ntz, reply string"))


def test_lineage_comes_from_the_newest_document_whatever_the_spelling(spark):
    got = {tuple(r) for r in DOC.column_lineage(DOC.with_object_payload(unwrapped(spark))).collect()}
    assert got == {(1, 1, "7", "a", "b", "", "x|y"), (1, 2, "", "", "", "", ""), (1, 3, "true", "", "", "", "")}


def test_backlog_says_why_a_script_needs_a_document(spark):
    scripts = [(1, "a", dt.datetime(2026, 3, 5)), (2, "b", dt.datetime(2026, 3, 1)), (3, "c", dt.datetime(2026, 3, 4)), (4, "d", dt.datetime(2026, 3, 1))]
    table = spark.createDataFrame(scripts, "file_id bigint, path string, modification_time timestamp_ntz")
    got = {tuple(r) for r in DOC.documentation_backlog(table, unwrapped(spark)).collect()}
    assert got == {(2, "b", "no_usable_reply", 1, None), (3, "c", "script_changed", 1, dt.datetime(2026, 3, 3)), (4, "d", "never_requested", 0, None)}


def test_scripts_take_layouts_in_turn(spark):
    scripts = spark.createDataFrame([(i,) for i in (9, 2, 4, 30, 7)], "file_id bigint").repartition(3)
    layouts = spark.createDataFrame([(20,), (10,), (20,)], "sample_id bigint")
    assert {tuple(r) for r in DOC.pair_in_turn(scripts, layouts, "file_id", "sample_id").collect()} == {(2, 10), (4, 20), (7, 10), (9, 20), (30, 10)}
    assert {r["sample_id"] for r in DOC.pair_in_turn(scripts, layouts.limit(0), "file_id", "sample_id").collect()} == {None}


def test_placeholders_inside_scripts_and_layouts(spark):
    texts = spark.createDataFrame([(1, r"a\1 $0 {reference_content}", "see {sql_content}"), (2, "", None)], "file_id bigint, text string, layout string")
    got = {r["file_id"]: r["prompt"] for r in DOC.fill_template(texts, "{reference_content}\n{sql_content}", F.col("layout")).collect()}
    assert got == {1: "see {sql_content}\n" + r"a\1 $0 see {sql_content}", 2: f"{DOC.FALLBACK_REFERENCE}\n"}
