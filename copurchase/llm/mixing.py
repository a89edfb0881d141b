"""Mixing sources to target weights along a low-discrepancy schedule.

The mix is a row of slots of equally many words. Sources of very different targets
have schedules of their own, with smaller slots for smaller sources, so that each gets
a few hundred slots at least. Slot k has the point
``frac(k * golden ratio)`` in [0, 1); where the point falls among the sources'
cumulative shares decides the source. Such points fill the interval evenly, so
every stretch of the schedule is close to the targets, not only the whole. The
n-th slot of a source takes the n-th block of that source, whose documents lie in
shuffled order, and starts over when the source is used up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copurchase.llm.storage import stored

WORDS = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
#: Words of a slot: at most this many, fewer where a source would have less than SLOTS slots.
SLOT_WORDS, SLOTS = 4_096, 200
#: Sources whose targets differ by no more than this factor share a schedule.
SPREAD = 8
#: Pieces in which a source's slots and documents are counted, so that none is one task's work.
SLOT_RUN, PARTS = 100_000, 4_096


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    spaced = F.translate(text, "\t\n\x0b\x0c\r", "     ")
    return F.coalesce(F.size(F.filter(F.split(spaced, " "), lambda w: w != "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], most: int) -> DataFrame:
    """Adds ``target`` to ``source`` and ``source_size``.

    Sources in the order of their code points, null last, have the ``weights`` in
    turn. They share the sum of all sizes; no target exceeds ``most`` times its
    source, and the others take the excess by weight. With sources sorted by the
    level at which they are full, those before some point are full and the rest
    share what is left. Works on one row for each source.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    full = Window.orderBy("level", "place")
    before, rest = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    return (
        sizes.withColumn("place", F.row_number().over(turn) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int")))
        .withColumn("top", F.lit(float(most)) * F.col("source_size"))
        .withColumn("level", F.col("top") / F.col("weight"))
        .withColumn("share", (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("top").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
        .withColumn("open", F.max(F.when(F.col("share") < F.col("level"), F.col("share"))).over(Window.partitionBy()))
        .withColumn("target", F.when(F.col("open").isNull() | (F.col("level") <= F.col("open")), F.col("top")).otherwise(F.col("open") * F.col("weight")))
        .select("source", "source_size", "target", "place")
    )


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """``slot``, ``place`` (of its source) and ``turn``: how many slots that source had before."""
    spark = targets.sparkSession
    whole = F.sum("target").over(Window.partitionBy())
    upto = F.sum("target").over(Window.orderBy("place"))
    cells = max(1, 4 * targets.count())
    spans = targets.where("target > 0").select("place", ((upto - F.col("target")) / whole).alias("low"), (upto / whole).alias("high"))
    cell = lambda point: F.least(F.floor(point * cells), F.lit(cells - 1))
    spans = spans.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))))
    points = spark.range(slots).select(F.col("id").alias("slot"), (F.col("id") * F.lit(GOLDEN) % 1).alias("point")).withColumn("cell", cell(F.col("point")))
    dealt = points.join(spans, "cell").where("low <= point and point < high").select("slot", "place", F.floor(F.col("slot") / SLOT_RUN).alias("run"))
    runs = dealt.groupBy("place", "run").count()
    runs = runs.select("place", "run", (F.sum("count").over(Window.partitionBy("place").orderBy("run")) - F.col("count")).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("place", "run").orderBy("slot"))
    return dealt.withColumn("within", within).join(runs, ["place", "run"]).select("slot", "place", (F.col("earlier") + F.col("within") - 1).alias("turn"))


def row_key(seed: int = 0) -> Column:
    """What orders the rows of a source; equal for rows with the same ``doc_id`` and ``text`` only."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def mix(docs: DataFrame, weights: list[float], most: int, seed: int = 0) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (its source's words in the mix) and ``taken`` (words the mix takes of
    it, repeats counted; at most ``most`` times ``size``).

    A null text has no words and takes part with 0. A null source is a source. The
    result depends on the rows and ``seed`` alone, whatever their order or partitions.
    """
    return keyed_mix(docs, weights, most, seed).drop("key")


def keyed_mix(docs: DataFrame, weights: list[float], most: int, seed: int = 0) -> DataFrame:
    """The mix with the ``row_key`` of each row as ``key``, which rows without an id have too."""
    sized = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"), row_key(seed).alias("key")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    level = F.when(F.col("target") > 0, F.floor(F.log(float(SPREAD), F.greatest("target", F.lit(1.0))))).otherwise(0)
    fitting = F.floor(F.pow(F.lit(float(SPREAD)), F.col("level")) / SLOTS)
    targets = stored(targets.withColumn("level", level).withColumn("words", F.greatest(F.lit(1), F.least(F.lit(SLOT_WORDS), fitting)).cast("long")), "targets")

    part = F.pmod("key", F.lit(PARTS)).alias("part")
    named = targets.withColumnRenamed("source", "name")
    placed = sized.select("*", part).join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    sums = sized.groupBy("source", part).agg(F.sum("size").alias("total"))
    sums = sums.join(named, F.col("source").eqNullSafe(F.col("name"))).select("place", "part", (F.sum("total").over(Window.partitionBy("place").orderBy("part")) - F.col("total")).alias("offset"))
    inside = Window.partitionBy("place", "part").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumn("end", F.sum("size").over(inside)).join(sums, ["place", "part"]).withColumn("end", F.col("end") + F.col("offset"))

    words, blocks = F.col("words"), F.ceil(F.col("source_size") / F.col("words"))
    # One schedule for each level, of which there are as many as the largest target has digits.
    levels = targets.groupBy("level").agg(F.ceil(F.sum("target") / F.max("words")).alias("slots")).collect()
    schedules = [schedule(targets.where(F.col("level") == r.level), r.slots) for r in levels] or [schedule(targets, 0)]
    slots = reduce(DataFrame.union, schedules).join(targets, "place")
    uses = slots.where(F.col("turn") < most * blocks).groupBy("place", (F.col("turn") % blocks).alias("block")).agg(F.count("*").alias("uses"))
    start = F.col("end") - F.col("size")
    pieces = placed.where("size > 0").withColumn("block", F.explode(F.sequence(F.floor(start / words), F.floor((F.col("end") - 1) / words))))
    overlap = F.least("end", (F.col("block") + 1) * words) - F.greatest(start, F.col("block") * words)
    same = ["place", "part", "key", "doc_id", "size", "end", "source_size", "target"]
    taken = pieces.withColumn("overlap", overlap).join(uses, ["place", "block"], "left").groupBy(*same).agg(F.sum(F.col("overlap") * F.coalesce("uses", F.lit(0))).alias("taken"))
    none = placed.where("size = 0").select(*same, F.lit(0).cast("long").alias("taken"))
    return taken.union(none).select("key", "doc_id", "size", "source_size", "target", "taken")
