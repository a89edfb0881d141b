"""Benchmark items that lie inside documents, found by size-partitioned MinHash sketches.

A short item inside a long document has next to no Jaccard similarity with it, so
the search is for containment. Items are partitioned by their number of shingles.
The sketch of an item is its smallest shingle hashes, so many for its partition
that a document holding enough of the item must hold one of them: with containment
of at least t, at most (1 - t) * n of n shingles are missing. Documents that hold a
sketched hash are candidates, found with hashes alone. Only their texts are read again,
and the shingles themselves decide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copurchase.llm.storage import stored

#: Sketch hashes that are matched with all documents at a time (16 bytes each).
INDEX_ROWS = 500_000


def words(text: Column) -> Column:
    """Runs of letters and digits, in lower case; none for null."""
    return F.coalesce(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""), F.array().cast("array<string>"))


def shingle_hashes(parts: Column, length: int) -> Column:
    starts = F.when(F.size(parts) >= length, F.sequence(F.lit(1), F.size(parts) - length + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda k: F.xxhash64(*(F.element_at(parts, k + i) for i in range(length)))))


def shingles(parts: Column, length: int) -> Column:
    starts = F.when(F.size(parts) >= length, F.sequence(F.lit(1), F.size(parts) - length + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda k: F.concat_ws(" ", *(F.element_at(parts, k + i) for i in range(length)))))


def item_sketches(items: DataFrame, shingle: int, share: float) -> DataFrame:
    """``item_id``, ``length`` (of its shingles), ``parts`` (all shingles) and ``sketch``.

    An item with fewer words than a shingle is one shingle of its own length. Items
    without words are left out: they would be in every document.
    """
    split = items.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0).withColumn("length", F.least(F.size("w"), F.lit(shingle)))
    by = [split.where(F.col("length") == n).select("item_id", "length", shingles(F.col("w"), n).alias("parts"), shingle_hashes(F.col("w"), n).alias("hashes")) for n in range(1, shingle + 1)]
    every = reduce(DataFrame.union, by)
    # A partition holds items of up to 2^k shingles; its sketch serves the largest of them.
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("parts"))))
    return every.select("item_id", "length", "parts", F.slice(F.sort_array("hashes"), F.lit(1), (F.floor(largest * F.lit(round(1 - share, 9))) + 1).cast("int")).alias("sketch"))


def contaminated(docs: DataFrame, items: DataFrame, shingle: int = 5, share: float = 0.8) -> DataFrame:
    """Pairs ``doc_id``, ``item_id`` with ``containment``: the share of the item's distinct
    word shingles that the document has, at least ``share``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``. Null and
    empty texts match nothing. Rows with one ``doc_id`` count as one document if any of
    them matches. Items go through in lots of a bounded size, each against all documents.
    """
    known = stored(item_sketches(items, shingle, share), "items")
    sizes = {r.length: r.n for r in known.groupBy("length").agg(F.sum(F.size("sketch")).alias("n")).collect()}
    # Rows with one key are equal or, at worst, checked for each other's items.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("row", F.xxhash64("doc_id", "text"))
    found = []
    for length, total in sorted(sizes.items()) or [(shingle, 1)]:
        of_length = known.where(F.col("length") == length)
        hashed = texts.select("row", words(F.col("text")).alias("w")).select("row", F.explode(shingle_hashes(F.col("w"), length)).alias("hash"))
        lots = -(-total // INDEX_ROWS)
        met = []
        for lot in range(lots):
            index = of_length.where(F.pmod(F.xxhash64("item_id"), F.lit(lots)) == lot).select("item_id", F.explode("sketch").alias("hash"))
            met.append(hashed.join(F.broadcast(index), "hash").select("row", "item_id"))
        candidates = stored(reduce(DataFrame.union, met).distinct(), "candidates")
        pairs = texts.join(candidates, "row").select("doc_id", "item_id", words(F.col("text")).alias("w")).join(of_length.select("item_id", "parts"), "item_id")
        held = F.size(F.array_intersect(shingles(F.col("w"), length), F.col("parts"))) / F.size("parts")
        found.append(pairs.select("doc_id", "item_id", held.alias("containment")).where(F.col("containment") >= share))
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
