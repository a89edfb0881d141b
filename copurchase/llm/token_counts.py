"""Tokens of each document, counted without making ids for the documents.

A pre-token is a run without white space; the tokenizer never merges across one.
Each distinct pre-token is encoded once in the whole corpus, and its count meets
the documents' pre-token frequencies in a join. Pre-tokens that make up a fixed
share of the corpus travel to the tasks as a table instead: there can be only so
many of them, and they are most of what a join would have to move.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copurchase.llm.storage import stored
from copurchase.llm.words import WordIds

#: A pre-token is frequent if it is at least this share of all; so at most 1 / share are.
FREQUENT_SHARE = 1 / 4_000_000
#: Distinct pre-tokens that a task gathers before it hands on their sums.
GATHERED = 400_000


def pretoken_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: how often each pre-token occurs in all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(text.encode().split())
                if len(seen) >= GATHERED:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def token_counts(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): ``n_bytes``, ``n_tokens``, ``over_limit``.

    A null text counts as empty (0 tokens). Rows with a repeated ``doc_id``, null
    included, are told apart by 64-bit hashes of their texts; equal rows stay as many as they were.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordIds(definition.value)
        for batch in batches:
            yield batch.assign(tokens=[len(encoder[word]) // encoder.dtype.itemsize for word in batch["word"]])

    pieces = stored(pretoken_counts(docs).mapInPandas(encode, "word binary, n long, tokens long"), "pretokens")
    least = (pieces.agg(F.sum("n")).first()[0] or 0) * FREQUENT_SHARE
    frequent = spark.sparkContext.broadcast({bytes(r.word): r.tokens for r in pieces.where(F.col("n") >= least).select("word", "tokens").toLocalIterator()})

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for each rarer pre-token of a document; the first also has what is known
        already. A document without any gets a key with a space, which no pre-token has."""
        known = frequent.value
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, tie, text in zip(batch["doc_id"], batch["tie"], batch["text"]):
                rare, total, data = Counter(), 0, text.encode()
                for word in data.split():
                    if (tokens := known.get(word)) is None:
                        rare[word] += 1
                    else:
                        total += tokens
                first = (1, len(data), total)
                for word, n in rare.items() or ((b" %d" % tie, 0),):
                    rows.append((doc_id, tie, *first, word, n))
                    first = (0, 0, 0)
            yield pd.DataFrame(rows, columns=["doc_id", "tie", "copies", "n_bytes", "known", "word", "n"]).astype({"doc_id": "Int64"})

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("tie"), text.alias("text"))
    parts = rows.mapInPandas(frequencies, "doc_id long, tie long, copies int, n_bytes long, known long, word binary, n int")
    joined = parts.join(pieces.where(F.col("n") < least).select("word", "tokens"), "word", "left")
    found = joined.groupBy("doc_id", "tie").agg(
        F.sum("copies").alias("copies"),
        F.sum("n_bytes").alias("n_bytes"),
        F.sum(F.col("known") + F.col("n") * F.coalesce("tokens", F.lit(0))).alias("n_tokens"),
    )
    each = found.select("doc_id", F.expr("n_bytes div copies").alias("n_bytes"), F.expr("n_tokens div copies").alias("n_tokens"), F.explode(F.expr("sequence(1L, copies)")).alias("copy"))
    return each.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
