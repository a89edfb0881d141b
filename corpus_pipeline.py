"""From raw documents to token records: filter, deduplicate, decontaminate, mix, encode.

Each stage reads what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.llm import decontaminate, mixing, quality, queries, simhash
from copurchase.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.judge(docs, model).where("kept").select("row.*")


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id`` (a 64-bit hash of id and text), ``text`` and the whole row as ``document``.

    Ids may be missing or shared by different texts, so decisions go by these hashes.
    """
    return docs.select(mixing.row_key().alias("doc_id"), "text", F.struct("*").alias("document"))


def without(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents of keyed ``rows``, less those in ``ids`` (``doc_id``)."""
    return rows.join(stored(ids.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select("document.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    rows = keyed(docs)
    groups = stored(simhash.near_duplicates(rows, shingle=3, distance=2), "groups")
    rest = without(rows, groups.where("doc_id <> component_id"))
    # Rows with the same id and text have one key and are still all there.
    repeated = not groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").isEmpty()
    return rest.dropDuplicates(["doc_id", "text"]) if repeated else rest


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = keyed(docs)
    return without(rows, decontaminate.contaminated(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, to the nearest whole number."""
    taken = mixing.keyed_mix(docs, queries.MIX_WEIGHTS, queries.MIX_REPEATS)
    copies = taken.where("size > 0").select("key", F.round(F.col("taken") / F.col("size")).cast("int").alias("copies")).where("copies > 0")
    copies = stored(copies, "copies").groupBy("key").agg(F.max("copies").alias("copies"))
    # The list of copies grows with the documents, so it is not broadcast. It is held in memory by parts, and texts are not sorted.
    repeats = docs.select(mixing.row_key().alias("key"), F.struct("*").alias("document")).join(copies.hint("shuffle_hash"), "key")
    return repeats.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def token_records(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token records of the mix."""
    return queries.encoded(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("source mix", mixed_documents),
    ("token records", token_records),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written before the next reads it."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
