"""Shards are even, gapless and keep linked rows together, on made-up rows."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dimloom.llm.sharding import admitted_shares, shard_rows

TABLE = "slot int, shard string, text string"  # two columns named like the operator's own


def place(spark, texts, shards):
    rows = [(i, None, t) for i, t in enumerate(texts)]
    return shard_rows(spark.createDataFrame(rows, TABLE).repartition(5), F.col("text"), shards).collect()


def together(found):
    """Share of linked pairs that lie in one shard."""
    groups = defaultdict(Counter)
    for r in found:
        groups[r["row"]["text"]][r["shard"]] += 1
    linked = sum(sum(g.values()) * (sum(g.values()) - 1) for t, g in groups.items() if t is not None)
    return sum(n * (n - 1) for t, g in groups.items() if t is not None for n in g.values()) / max(linked, 1)


@pytest.mark.parametrize("texts, least", [
    ([f"t{i}" for i in range(101)], 0.0),
    ([f"t{i // 2}" for i in range(240)], 0.8),  # every row has one twin, so there are no free rows to make room
    ([f"t{i}" for i in range(300)] + [f"g{i // 5}" for i in range(300)], 0.95),
    (["same"] * 200 + [f"t{i}" for i in range(400)] + [None] * 30 + [""] * 20, 0.34),  # needs 2.5 of 8 shards, so 0.37 is the most
    ([None] * 50, 0.0),
])
def test_shards_are_even_and_keep_links(spark, texts, least):
    found = place(spark, texts, 8)
    assert sorted(r["row"]["slot"] for r in found) == list(range(len(texts)))
    shards = defaultdict(list)
    for r in found:
        shards[r["shard"]].append(r["slot"])
    assert max(map(len, shards.values())) - min(len(shards[s]) for s in range(8)) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert together(found) >= least


def test_few_rows_and_none(spark):
    assert {r["shard"] for r in place(spark, ["a", "a", "b"], 8)} == {0, 1, 2}
    assert shard_rows(spark.createDataFrame([], TABLE), F.col("text")).collect() == []


def test_no_shard_takes_more_than_its_quota():
    wanted = {(0, 1): 50, (1, 0): 10, (2, 1): 30}
    shares = admitted_shares(wanted, [100, 95, 90], [100, 100, 100])
    moved = {k: wanted[k] * v for k, v in shares.items()}
    assert 95 + moved[0, 1] + moved[2, 1] - moved[1, 0] <= 100.5 and 9 < moved[1, 0] <= 10 and sum(moved.values()) > 20
