"""Toxic documents by compression distance.

Two zstandard dictionaries are trained, one on the language of toxic texts, one on
ordinary language. A window (a word between fixed padding, which lets the
compressor look for matches in short input) is closer to the text whose dictionary
makes it shorter. A document's evidence is by how much, over the windows past a
threshold; a calibration on other labelled documents turns it into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copurchase.llm.logistic import fit
from copurchase.llm.storage import stored

#: Labelled documents to learn from, at most: three quarters for dictionaries, the rest for calibration.
TRAINED_ON = 24_000
#: Words in a dictionary, at most; toxic ones are in this share of toxic texts and so many times likelier there.
DICTIONARY_WORDS, TOXIC_SHARE, TOXIC_RATIO = 3_000, 0.01, 60
#: Bytes by which the toxic dictionary must shorten a window; the evidence of a document counts up to MOST.
GAIN, MOST = 3, 15
PADDING = b"~" * 12
MARKS = b".,!?;:\"'()[]*#$%&|-"
#: Bytes of a window, at most, and what neighbouring windows of a longer word share.
LONGEST, SHARED = 200, 50
#: Windows whose result a worker keeps.
REMEMBERED = 1_000_000


def windows(text: str) -> list[bytes]:
    """The words between Unicode white space; overlapping pieces of words that are too long,
    such as whole paragraphs in scripts without spaces."""
    words = [word.strip(MARKS) for word in " ".join(text.lower().split()).encode().split(b" ")]
    if max(map(len, words)) <= LONGEST:
        return words
    return [word[k : k + LONGEST] for word in words for k in range(0, max(1, len(word) - SHARED), LONGEST - SHARED)]


def compressor(words: list[bytes]):
    content = b" ".join([*words, b"        "])
    learnt = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, source_size=64, dict_size=len(content), format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0, min_match=4
    )
    learnt.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=learnt, compression_params=settings).compress


class Gains(dict):
    """By how many bytes the toxic dictionary beats the ordinary one, for each window."""

    def __init__(self, ordinary: list[bytes], toxic: list[bytes]):
        super().__init__()
        self.ordinary, self.toxic, self.bare = compressor(ordinary), compressor(toxic), compressor([])

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        window = b"%s %s %s" % (PADDING, word, PADDING)
        size = len(self.toxic(window))
        gain = len(self.ordinary(window)) - size
        if gain >= GAIN:  # a poor match can lengthen a window, so the dictionary must beat none too
            gain = min(gain, len(self.bare(window)) - size)
        self[word] = gain = gain if gain >= GAIN else 0
        return gain


_GAINS: dict[int, Gains] = {}


def gains(ordinary: list[bytes], toxic: list[bytes]) -> Gains:
    """One table of gains for each worker, kept from task to task."""
    key = hash((*ordinary, None, *toxic))
    if key not in _GAINS:
        _GAINS.clear()
        _GAINS[key] = Gains(ordinary, toxic)
    return _GAINS[key]


def add_evidence(docs: DataFrame, dictionaries: tuple[list[bytes], list[bytes]]) -> DataFrame:
    """Replace ``text`` by ``evidence``; ``docs`` has ``doc_id``, ``text`` and ``toxic`` only."""
    sent = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = gains(*sent.value)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "toxic": batch["toxic"].astype("Int32"), "evidence": [min(MOST, sum(map(found.__getitem__, windows(text)))) for text in batch["text"]]})

    return docs.mapInPandas(work, "doc_id long, toxic int, evidence int")


def learn_dictionaries(docs: DataFrame) -> tuple[list[bytes], list[bytes]]:
    """The words most typical of ordinary and of toxic texts, the most typical last."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[int(toxic)].update({w for w in windows(text) if len(w) > 2})
        for toxic in (0, 1):
            yield pd.DataFrame({"word": list(seen[toxic]), "ordinary": [n * (1 - toxic) for n in seen[toxic].values()], "toxic": [n * toxic for n in seen[toxic].values()]})

    counts = docs.select("text", "toxic").mapInPandas(count, "word binary, ordinary long, toxic long").groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    counts = stored(counts, "words")
    n = {r.toxic: r["count"] for r in docs.groupBy("toxic").count().collect()}
    top = lambda rows, by: [bytes(r.word) for r in rows.orderBy(F.desc(by), "word").limit(DICTIONARY_WORDS).collect()][::-1]
    typical = (F.col("toxic") >= max(4, TOXIC_SHARE * n.get(1, 0))) & (F.col("toxic") * n.get(0, 0) >= TOXIC_RATIO * n.get(1, 0) * (F.col("ordinary") + 0.5))
    return top(counts.where(~typical), "ordinary"), top(counts.where(typical), "toxic")


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``.

    Only labels of documents whose ``crc32(doc_id) % 4`` is not 2 are learnt from; the
    rest are ``held_out`` for measuring. Null and empty texts have no evidence and get
    the lowest score. Without labels, or with one kind only, all get the same score.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    known = labels.where("toxic is not null and doc_id is not null").where(~held_out).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINED_ON), "labels")
    quarter = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(4))
    taught = rows.join(known, "doc_id")
    dictionaries = learn_dictionaries(taught.where(quarter > 0))
    seen = add_evidence(taught.where(quarter == 0), dictionaries).groupBy("evidence", "toxic").count().toPandas().astype(float)
    shape = lambda e: np.column_stack((np.log1p(e), e > 0))
    weights = fit(shape(seen["evidence"].to_numpy()), seen["toxic"].to_numpy(), seen["count"].to_numpy(), ridge=0.01)
    chances = 1 / (1 + np.exp(-np.column_stack((shape(np.arange(MOST + 1)), np.ones(MOST + 1))) @ weights))
    score = F.element_at(F.array(*(F.lit(float(p)) for p in np.maximum.accumulate(chances))), F.col("evidence") + 1)
    scored = add_evidence(rows.withColumn("toxic", F.lit(None).cast("int")), dictionaries)
    return scored.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= threshold).cast("int").alias("predicted"))
