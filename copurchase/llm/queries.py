"""The corpus operators applied to whole tables, with production settings.

Every function takes a session and a folder that holds the tables as
``<table>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.llm import decontaminate, licenses, mixing, perplexity, personal_data, phrases, quality, records, repeats, simhash, token_counts, toxicity
from copurchase.session import work_folder

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
CONTEXT = 2_048
MIX_WEIGHTS, MIX_REPEATS = [1, 2, 3], 3


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer() -> str:
    """The vocabulary's definition, from the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER).read_text(encoding="utf-8")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary token records; list each as read back, with a checksum of its ids."""
    return encoded(documents(spark, folder))


def encoded(docs: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    target = work_folder(spark, "records")
    records.write_records(docs, tokenizer(), target, END_ID)
    return records.read_records(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 2048."""
    return token_counts.token_counts(documents(spark, folder), tokenizer(), CONTEXT)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: 3-word shingles, at most 2 differing bits."""
    return simhash.near_duplicates(documents(spark, folder), shingle=3, distance=2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources takes of each document: weights 1, 2, 3 in turn, no more than three passes."""
    return mixing.mix(documents(spark, folder), MIX_WEIGHTS, MIX_REPEATS)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least 0.8 of a benchmark item's 5-word shingles."""
    return decontaminate.contaminated(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Posterior quality of every document, from its text, site and section."""
    docs = documents(spark, folder)
    model = quality.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.judge(docs, model).select("row.doc_id", "site", "section", "text_quality", "section_quality", "quality", "kept")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic; flagged from 0.3."""
    return toxicity.toxicity(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"), threshold=0.3)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repeat counts of every document, and whether it passes them and its language's perplexity band."""
    return perplexity.quality_rules(documents(spark, folder))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    return personal_data.personal_data(documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that the corpus has twice."""
    return repeats.remove_repeats(documents(spark, folder), length=400)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 firmest phrases of two and three words in each language."""
    return phrases.collocations(documents(spark, folder), least=10, covered=50, top=2_000)


PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT COALESCE(lang, 'und') AS lang,
           UNNEST(string_split_regex(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\n-\r]')) AS piece
    FROM documents
),
split AS (SELECT lang, list_filter(string_split_regex(piece, '[ \t]+'), lambda w: w <> '') AS w FROM pieces),
places AS (SELECT lang, w, UNNEST(range(1, len(w) + 1)) AS i FROM split),
phrases AS (
    SELECT lang, k, array_to_string(w[i:i + k - 1], ' ') AS phrase, COUNT(*) AS f
    FROM places, (SELECT UNNEST([1, 2, 3]) AS k) WHERE i + k - 1 <= len(w) GROUP BY ALL
),
candidates AS (SELECT lang, k, phrase, f AS a, string_split(phrase, ' ') AS w FROM phrases WHERE k > 1 AND f >= 10),
cuts AS (SELECT *, UNNEST(range(1, k)) AS cut FROM candidates),
scored AS (
    SELECT c.lang, c.phrase, c.a, x.f AS l, y.f AS r, c.cut,
           CAST(1000000 * CAST(c.a AS HUGEINT) * c.a // (CAST(x.f AS HUGEINT) * y.f) AS BIGINT) AS score
    FROM cuts c
    JOIN phrases x ON x.lang = c.lang AND x.phrase = array_to_string(c.w[:c.cut], ' ')
    JOIN phrases y ON y.lang = c.lang AND y.phrase = array_to_string(c.w[c.cut + 1:], ' ')
),
lowest AS (SELECT * FROM scored QUALIFY ROW_NUMBER() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1),
inner_parts AS (
    SELECT lang, array_to_string(w[i:i + 1], ' ') AS phrase, MAX(a) AS longer
    FROM candidates, (SELECT UNNEST([1, 2]) AS i) WHERE k = 3 GROUP BY ALL
),
free AS (SELECT s.* FROM lowest s LEFT JOIN inner_parts p USING (lang, phrase) WHERE p.longer IS NULL OR 100 * p.longer < 50 * s.a),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, encode(phrase)) AS rank FROM free)
SELECT lang, rank, phrase, a, l, r, CAST(SUM(f) AS BIGINT) AS n, score
FROM ranked JOIN (SELECT lang, f FROM phrases WHERE k = 1) USING (lang)
WHERE rank <= 2000 GROUP BY ALL
"""


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License statements and notices of every document."""
    found = licenses.find_licenses(documents(spark, folder))
    exact = F.filter("found", lambda f: f["exact"])

    def names(places: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(F.transform(places, lambda f: f["license"]))), ",")

    starts = F.transform(exact, lambda f: f["first"])
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        names(exact).alias("base_labels"), names(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda f: f["share"])), F.lit(0.0)).alias("score"))
