"""Even shards that keep linked rows together, by balanced label propagation.

Rows with the same link key are linked. Each starts with a drawn shard. In
every round, a link group's rows move towards the shards where most of its rows
already are. Quotas hold throughout: a shard takes in only as many rows as it
has room for or gives away, and what does not fit waits for the next round.
Rows of one group in one shard are interchangeable, so the state of a round is
the number of rows for each group and shard, never a list of links; a group
larger than a shard settles in as few shards as can hold it.

Rows without links fill the rest. In the end, row counts differ by one at most,
and each shard's rows have slots from 0 without gaps. Slots come from positions
within blocks of the stored table plus each block's offset, so no shard is ever
gathered in one task.

Everything runs as DataFrame functions. The driver sees only sums for each pair
of shards. Rows without a link key have no links; repeated rows each get a slot
of their own; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.workspace import new_work_dir

ROUNDS = 10
FREE = -1  # label of rows without links
LARGE = 16  # groups over 1/16 of a shard are joined apart; there are at most 16 for each shard
BLOCK_BITS = 33  # monotonically_increasing_id numbers the rows of a block in its lower bits


def admitted_shares(wanted: dict[tuple[int, int], int], loads: list[int], quotas: list[int]) -> dict[tuple[int, int], float]:
    """Share of each wanted move (from, to) that can take place without any shard passing its quota."""
    moves = {k: float(v) for k, v in wanted.items()}
    for _ in range(200):
        full = False
        for shard, quota in enumerate(quotas):
            arriving = sum(v for (_, to), v in moves.items() if to == shard)
            room = max(quota - loads[shard] + sum(v for (source, _), v in moves.items() if source == shard), 0.0)
            if arriving > room + 0.5:
                full = True
                for k in moves:
                    if k[1] == shard:
                        moves[k] *= room / arriving
        if not full:
            break
    return {k: v / wanted[k] for k, v in moves.items()}


def _pick(values: list, at: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), at)


def _draw(*columns: str | Column) -> Column:
    """An even draw from [0, 1) that stays the same whenever a task is repeated."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / F.lit(float(1 << 30))


def propagate_labels(counts: DataFrame, quotas: list[int], folder: str, rounds: int = ROUNDS) -> DataFrame:
    """Settle link groups in shards; ``counts`` and the result: link, total (rows of the group), shard, rows."""
    spark, largest = counts.sparkSession, max(max(quotas), 1)
    counts.write.parquet(f"{folder}/round-0")
    for number in range(1, rounds + 1):
        counts = spark.read.parquet(f"{folder}/round-{number - 1}")
        loads = [0] * len(quotas)
        for row in counts.groupBy("shard").agg(F.sum("rows").alias("rows")).collect():
            loads[row["shard"]] = row["rows"]
        room = _pick([max(quota - load, 0) for quota, load in zip(quotas, loads)], F.col("shard"))
        # The best homes could hold the most of the group, then hold the most already.
        rank = F.struct(-F.least("total", F.col("rows") + room), -F.col("rows"), F.xxhash64("link", "shard"), "shard")
        homes = counts.groupBy("link").agg(F.slice(F.array_sort(F.collect_list(rank)), 1, F.ceil(F.max("total") / largest).cast("int")).getField("shard").alias("homes"))
        turn = F.pmod(F.xxhash64("link", "shard", F.lit(number)), F.size("homes")).cast("int")
        aimed = counts.join(homes, "link").withColumn("target", F.when(F.array_contains("homes", F.col("shard")), F.col("shard")).otherwise(F.get("homes", turn)))
        wanted = {(r["shard"], r["target"]): r["rows"] for r in aimed.where("shard <> target").groupBy("shard", "target").agg(F.sum("rows").alias("rows")).collect()}
        shares = admitted_shares(wanted, loads, quotas)
        if sum(shares[k] * wanted[k] for k in wanted) < 1:
            break
        pair = F.col("shard") * len(quotas) + F.col("target")
        share = F.coalesce(_pick([shares.get(divmod(k, len(quotas)), 0.0) for k in range(len(quotas) ** 2)], pair), F.lit(0.0))
        moved = aimed.withColumn("moved", F.floor(F.col("rows") * share + _draw("link", "shard", F.lit(-number))).cast("bigint"))
        moved = moved.withColumn("moved", F.when(share > 0, F.least("moved", "rows")).otherwise(0))
        parts = F.array(F.struct("shard", (F.col("rows") - F.col("moved")).alias("rows")), F.struct(F.col("target").alias("shard"), F.col("moved").alias("rows")))
        moved.select("link", "total", F.inline(parts)).where("rows > 0").groupBy("link", "total", "shard").agg(F.sum("rows").alias("rows")).write.parquet(f"{folder}/round-{number}")
        counts = spark.read.parquet(f"{folder}/round-{number}")
    return counts


def _label_rows(rows: DataFrame, counts: DataFrame, large: int) -> DataFrame:
    """(at, label): deal the rows of each group over its shards in the settled proportions; FREE for rows without links."""
    shards = F.array_sort(F.collect_list(F.struct("shard", "rows")))
    groups = counts.groupBy("link").agg(F.max("total").alias("total"), shards.alias("parts"))
    few = groups.where(F.col("total") > large).select("link", F.struct("total", "parts").alias("few"))
    many = groups.where(F.col("total") <= large).select(F.col("link").alias("key"), F.struct("total", "parts").alias("many"))
    # A group in ``few`` may hold most rows, so its rows meet the others under keys of their own.
    found = rows.join(F.broadcast(few), "link", "left").withColumn("key", F.when(F.col("few").isNull() & F.col("link").isNotNull(), F.col("link")).otherwise(F.xxhash64("at")))
    group = F.coalesce("few", F.when(F.col("link").isNotNull(), F.col("many")))
    drawn = F.floor(_draw("at", F.lit("part")) * group["total"])
    start = F.struct(F.lit(0).cast("bigint").alias("seen"), F.lit(FREE).alias("shard"))

    def step(state: Column, part: Column) -> Column:
        seen = state["seen"] + part["rows"]
        return F.struct(seen.alias("seen"), F.when((state["shard"] == FREE) & (drawn < seen), part["shard"]).otherwise(state["shard"]).alias("shard"))

    label = F.aggregate(group["parts"], start, step, lambda state: state["shard"])
    return found.join(many, "key", "left").select("at", F.coalesce(label, F.lit(FREE)).alias("label"))


def _settle(labelled: DataFrame, quotas: list[int]) -> DataFrame:
    """(at, shard, slot) from (at, label): rows beyond a shard's quota and free rows fill the gaps of the others."""
    block = F.shiftright("at", BLOCK_BITS).alias("block")
    sizes = labelled.groupBy("label", block).agg(F.count("*").alias("rows"))
    before = Window.partitionBy("label").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one row for each block
    offsets = sizes.select("label", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    loads = {r["label"]: r["rows"] for r in sizes.groupBy("label").agg(F.sum("rows").alias("rows")).collect()}

    kept = [min(loads.get(shard, 0), quota) for shard, quota in enumerate(quotas)]
    spilled = [loads.get(shard, 0) - k for shard, k in enumerate(kept)]
    spill_starts = list(accumulate(spilled, initial=loads.get(FREE, 0)))
    gap_ends = list(accumulate(quota - k for quota, k in zip(quotas, kept)))

    within = Window.partitionBy("label", "block").orderBy("at")
    placed = labelled.select("at", "label", block).withColumn("nth", F.row_number().over(within) - 1).join(offsets, ["label", "block"])
    position, label = F.col("offset") + F.col("nth"), F.col("label")
    stays = (label != FREE) & (position < _pick(quotas, label))
    free = F.when(label == FREE, position).otherwise(_pick(spill_starts, label) + position - _pick(quotas, label))
    gap = reduce(lambda rest, shard: F.when(F.col("free") < gap_ends[shard], shard).otherwise(rest), reversed(range(len(quotas))), F.lit(None).cast("int"))
    gap_starts = [k - (end - (quota - k)) for k, end, quota in zip(kept, gap_ends, quotas)]
    return placed.select("at", F.when(stays, label).alias("stays"), position.alias("position"), free.alias("free")).withColumn("gap", gap).select(
        "at", F.coalesce("stays", "gap").cast("int").alias("shard"),
        F.when(F.col("stays").isNotNull(), F.col("position")).otherwise(F.col("free") + _pick(gap_starts, F.col("gap"))).cast("bigint").alias("slot"),
    )


def shard_rows(table: DataFrame, link: Column, shards: int = 24, rounds: int = ROUNDS) -> DataFrame:
    """(row, shard, slot) for every row of ``table``; ``row`` is the input row as a struct, so that no name can clash.

    ``link`` names what linked rows have in common; rows where it is null have no links.
    """
    spark, folder = table.sparkSession, new_work_dir(table.sparkSession, "shards")
    linked = table.select(F.struct("*").alias("row"), F.when(link.isNotNull(), F.xxhash64(link)).alias("link"))
    linked.withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    stored = spark.read.parquet(f"{folder}/rows")
    rows = stored.select("at", "link")

    total = rows.count()
    quotas = [total // shards + (shard < total % shards) for shard in range(shards)]
    drawn = F.pmod(F.xxhash64("at"), F.lit(shards)).cast("int").alias("shard")
    counts = rows.where("link IS NOT NULL").groupBy("link", drawn).agg(F.count("*").alias("rows"))
    totals = counts.groupBy("link").agg(F.sum("rows").alias("total")).where("total > 1")
    counts = propagate_labels(counts.join(totals, "link").select("link", "total", "shard", "rows"), quotas, folder, rounds)

    _label_rows(rows, counts, total // (shards * LARGE)).write.parquet(f"{folder}/labels")
    return stored.join(_settle(spark.read.parquet(f"{folder}/labels"), quotas), "at").select("row", "shard", "slot")
