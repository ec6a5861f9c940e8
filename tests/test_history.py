"""The one-pass history replay equals a load-by-load fold of the same extracts."""

import decimal

import pandas as pd
import pytest
from conftest import data_dir

import brute
from dimloom.jobs import customer as J
from dimloom.plans.extracts import ExtractHistory
from dimloom.sources.tables import read_table


def _pdf(spark, scale):
    df = read_table(spark, data_dir(scale), "crm_snapshots")
    return df.toPandas()


def _norm_row(r):
    out = {}
    for k, v in r.items():
        if isinstance(v, decimal.Decimal):
            v = float(v)
        elif isinstance(v, pd.Timestamp):
            v = v.to_pydatetime()
        out[k] = v
    return out


@pytest.mark.parametrize("scale,mode", [("sf0.001", "tracked"), ("sf0.001", "exact"), ("sf0.01", "tracked")])
def test_replay_matches_fold(spark, scale, mode):
    pdf = _pdf(spark, scale)
    dim, log = brute.fold(brute.snapshot_batches(pdf), mode)
    h = ExtractHistory(read_table(spark, data_dir(scale), "crm_snapshots"), mode=mode)
    got = {brute.norm(r["customer_id"]): _norm_row(r.asDict()) for r in h.final_dimension().collect()}
    assert set(got) == set(dim)
    for k, want in dim.items():
        g = got[k]
        for c, v in want.items():
            v = float(v) if isinstance(v, decimal.Decimal) else v
            assert g[c] == v, (k, c, g[c], v)
    counts = {r["extract_id"]: r for r in h.action_counts().collect()}
    for bid, actions in log:
        vals = list(actions.values())
        c = counts[bid]
        assert (c["inserts"], c["updates"], c["unchanged"], c["retained"]) == (
            vals.count("INSERT"), vals.count("UPDATE"), vals.count("UNCHANGED"), vals.count("RETAINED"))


def test_classify_every_key_of_every_load(spark):
    pdf = _pdf(spark, "sf0.001")
    _, log = brute.fold(brute.snapshot_batches(pdf))
    got = J.classify_changes(spark, data_dir("sf0.001")).collect()
    got_set = {(r["extract_id"], brute.norm(r["customer_id"]), r["action"]) for r in got}
    want = {(bid, k, a) for bid, actions in log for k, a in actions.items()}
    assert got_set == want
    assert len(got) == len(want)


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    from dimloom.operators.keys import assign_surrogate_keys

    df = spark.range(0, 5000).selectExpr(
        "cast(id % 7 as int) as grp", "concat('k', cast(id * 7919 % 5000 as string)) as k"
    )
    a = assign_surrogate_keys(df, ["grp", "k"], "sk", start=10, num_partitions=3).collect()
    b = assign_surrogate_keys(df.repartition(11), ["grp", "k"], "sk", start=10, num_partitions=7).collect()
    ranked = sorted(a, key=lambda r: (r["grp"], r["k"]))
    assert [r["sk"] for r in ranked] == list(range(11, 11 + 5000))
    assert {r["k"]: r["sk"] for r in a} == {r["k"]: r["sk"] for r in b}
