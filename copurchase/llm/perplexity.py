"""Quality rules: counts of words, symbols and repeats, and a perplexity band for each language.

The language model is a modified Kneser-Ney model of four characters, with word
ends as characters. Every n-gram of all texts is counted, and its probability worked
out, in Spark tables. Workers hold sorted arrays of n-gram hashes and log-probabilities:
of all n-grams if these are few enough, or else of the most frequent ones. The others
are then looked up in the table by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from copurchase.llm.storage import stored

ORDER = 4
START, END = "\x02", "\x03"
MIX = np.uint64(0x9E3779B97F4A7C15)
#: N-grams that a worker holds, at most.
HELD = 4_000_000
NAMES = [f"c{k}" for k in range(ORDER)]
GATHERED, REMEMBERED, LOT = 300_000, 1_000_000, 256
SYMBOLS = "#*$%&|<>"
#: Allowed distance from the language's quartiles, in quartile ranges.
BAND = 3.0
METRICS = "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, surprise double, row long, rare array<long>, shares array<double>"


def characters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, each between ORDER - 1 starts and an end, and
    the owner of each position; -1 where the character is not predicted."""
    lead = START * (ORDER - 1)
    codes = np.frombuffer("".join(f"{lead}{w}{END}" for w in words).encode("utf-32-le"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(w) + ORDER for w in words])
    first = np.concatenate(([0], np.cumsum([len(w) + ORDER for w in words])[:-1])).astype(int)
    for k in range(ORDER - 1):
        owner[first + k] = -1
    return codes, owner


def hashes(columns: list[np.ndarray]) -> np.ndarray:
    total = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        total = (total ^ column) * MIX
        total ^= total >> np.uint64(29)
    return total


def gram_counts(docs: DataFrame) -> DataFrame:
    """``c0`` to ``c3`` (code points) and ``n`` for all ORDER-grams in all texts."""

    def grams(seen: Counter) -> pd.DataFrame:
        codes, owner = characters([w.decode() for w in seen])
        at = np.flatnonzero(owner >= 0)
        columns = [codes[at - k] for k in reversed(range(ORDER))]
        _, first, which = np.unique(hashes(columns), return_index=True, return_inverse=True)
        n = np.bincount(which, np.fromiter(seen.values(), float, len(seen))[owner[at]])
        return pd.DataFrame({f"c{k}": column[first].astype(int) for k, column in enumerate(columns)} | {"n": n.astype(int)})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(text.encode().split())
                if len(seen) >= GATHERED:
                    yield grams(seen)
                    seen.clear()
        if seen:
            yield grams(seen)

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(count, ", ".join(f"{c} int" for c in NAMES) + ", n long").groupBy(*NAMES).agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """For each order from the highest: sorted hashes and log-probabilities of n-grams, and
    sorted hashes and log-weights of the contexts that pass on to the next order.

    If not ``whole``, it has only the highest order's most frequent n-grams.
    """

    orders: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    unseen: float
    whole: bool = True

    def score(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Minus the log-probability of each word, its end included, without the n-grams
        that are left to the table; the word's place and the hash of each of these."""
        codes, owner = characters(words)
        at = np.flatnonzero(owner >= 0)
        total, open_ = np.zeros(len(at)), np.arange(len(at))
        for n, (grams, logp, contexts, weights) in zip(range(ORDER, 0, -1), self.orders):
            columns = [codes[at[open_] - k] for k in reversed(range(n))]
            keys = hashes(columns)
            found, p = lookup(grams, logp, keys)
            total[open_[found]] += p[found]
            open_, columns = open_[~found], [c[~found] for c in columns[:-1]]
            if not self.whole:
                return -np.bincount(owner[at], total, len(words)), owner[at[open_]], keys[~found]
            if n > 1 and len(open_):
                seen, w = lookup(contexts, weights, hashes(columns))
                total[open_[seen]] += w[seen]
        total[open_] += self.unseen
        return -np.bincount(owner[at], total, len(words)), np.zeros(0, int), np.zeros(0, np.uint64)

    def surprise(self, words: list[str]) -> np.ndarray:
        """Minus the log-probability of each word, its end included, by a whole model."""
        return self.score(words)[0]


def lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[at] == wanted, values[at]


def discounts(one: int, two: int, three: int, four: int) -> list[float]:
    """What n-grams that occur once, twice and more often give up, from how many occur
    once to four times; 0.5, 1 and 1.5 where these are too few."""
    if not (one and two and three and four):
        return [0.5, 1.0, 1.5]
    y = one / (one + 2 * two)
    return [float(np.clip(k - (k + 1) * y * more / less, 0.1, k)) for k, less, more in ((1, one, two), (2, two, three), (3, three, four))]


def kneser_ney(counts: DataFrame) -> list[DataFrame]:
    """For each order from the highest: code points, ``n``, ``logp`` and ``weight``, the
    log-weight of the context. Lower orders count the different characters before an n-gram.
    """
    levels = [counts]
    for n in range(ORDER - 1, 0, -1):
        levels.append(stored(levels[-1].groupBy(*NAMES[-n:]).agg(F.count("*").alias("n")), f"grams-{n}"))
    symbols = levels[-1].count() + 1
    orders: list[DataFrame] = []
    for n, level in enumerate(reversed(levels), 1):
        one, two, more = discounts(*level.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first())
        cut = F.least(F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more), F.col("n") * 0.9)
        # A context has at most as many n-grams as there are characters; so has the empty one.
        context = Window.partitionBy(*NAMES[-n:-1] or [F.lit(0)])
        rows = level.withColumn("cut", cut).withColumn("total", F.sum("n").over(context)).withColumn("spare", F.sum("cut").over(context) / F.col("total"))
        if orders:
            rows = rows.join(orders[-1].select(*NAMES[1 - n :], F.exp("logp").alias("below")), NAMES[1 - n :])
        else:
            rows = rows.withColumn("below", F.lit(1 / symbols))
        logp = F.log((F.col("n") - F.col("cut")) / F.col("total") + F.col("spare") * F.col("below"))
        orders.append(stored(rows.select(*NAMES[-n:], "n", logp.alias("logp"), F.log("spare").alias("weight")), f"model-{n}"))
    return orders[::-1]


def gather(orders: list[DataFrame]) -> Model:
    """The model that workers hold."""
    size, total = orders[0].agg(F.count("*"), F.sum("n")).first()
    whole = size <= HELD
    held = []
    for n, rows in zip(range(ORDER, 0, -1), orders if whole else [orders[0].where(F.col("n") >= total / HELD)]):
        found = rows.drop("n").toPandas()
        grams = list(found[NAMES[-n:]].to_numpy().astype(np.uint64).T)
        keys, logp, weight = hashes(grams), found["logp"].to_numpy(float), found["weight"].to_numpy(float)
        order = np.argsort(keys)
        contexts, first = np.unique(hashes(grams[:-1]) if n > 1 else np.zeros(len(keys), np.uint64), return_index=True)
        held.append((keys[order], logp[order], contexts, weight[first]))
    base = float(held[-1][3][0]) if whole and size else 0.0
    return Model(held, base - float(np.log(len(held[-1][0]) + 1)), whole)


def fit_model(docs: DataFrame) -> Model:
    return gather(kneser_ney(stored(gram_counts(docs), "grams")))


@F.pandas_udf(LongType())
def gram_key(a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.Series:
    return pd.Series(hashes([x.to_numpy().astype(np.uint64) for x in (a, b, c, d)]).view(np.int64))


def with_rare(rated: DataFrame, grams: DataFrame) -> DataFrame:
    """Add to ``surprise`` what the n-grams in ``rare`` bring, by their ``shares``."""
    wanted = rated.select("row", F.explode(F.arrays_zip("rare", "shares")).alias("x")).select("row", F.col("x.rare").alias("key"), F.col("x.shares").alias("share"))
    table = grams.select(gram_key(*NAMES).alias("key"), "logp")
    more = wanted.join(table, "key").groupBy("row").agg(F.sum(-F.col("logp") * F.col("share")).alias("more"))
    return rated.join(more, "row", "left").withColumn("surprise", F.col("surprise") + F.coalesce("more", F.lit(0.0))).drop("more")


def repeated_words(words: list[bytes]) -> int:
    """Words in 3-word windows that the text has twice or more."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    _, which, counts = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def duplicate_lines(text: str) -> int:
    lines = [line for line in text.encode().split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measure(docs: DataFrame, model: Model) -> DataFrame:
    """The METRICS of each row; ``surprise`` is null without words.

    It is the mean over the words of their nats a character, so that one long key or
    address does not make a text of prose look foreign. N-grams that ``model`` leaves to
    the table are not in it yet: ``rare`` has their hashes, ``shares`` their weights in the mean.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[bytes, float] = {}
        rare: dict[bytes, list[int]] = {}
        for batch in batches:
            for k in range(0, len(batch), LOT):
                lot = batch.iloc[k : k + LOT]
                split = [text.encode().split() for text in lot["text"]]
                if len(known) >= REMEMBERED:
                    known.clear()
                    rare.clear()
                if new := list(set().union(*split).difference(known)):
                    plain = [w.decode() for w in new]
                    nats, owners, keys = sent.value.score(plain)
                    known.update(zip(new, (nats / [len(w) + 1 for w in plain]).tolist()))
                    for owner, key in zip(owners.tolist(), keys.view(np.int64).tolist()):
                        rare.setdefault(new[owner], []).append(key)
                rows = []
                for doc_id, lang, text, row, words in zip(lot["doc_id"], lot["lang"], lot["text"], lot["row"], split):
                    chars = len(b"".join(words).decode())
                    surprise = sum(map(known.__getitem__, words)) / len(words) if words else None
                    shares: dict[int, float] = {}
                    for word in filter(rare.__contains__, words) if rare else ():
                        for key in rare[word]:
                            shares[key] = shares.get(key, 0.0) + 1 / (len(word.decode()) + 1) / len(words)
                    rows.append((doc_id, lang, len(words), chars, sum(map(text.count, SYMBOLS)), duplicate_lines(text), repeated_words(words), surprise, row, list(shares), list(shares.values())))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in METRICS.split(", ")]).astype({"doc_id": "Int64", "surprise": float})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    return rows.mapInPandas(work, METRICS)


def quality_rules(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``lang``, ``text``): the counts, ``base_failed``,
    ``kept``, ``surprise`` and the band ``low`` to ``high`` of its language.

    The band reaches from the language's quartiles outward, measured on the texts that
    pass the base rules. A null language is a language of its own. Null and empty texts
    have no words and fail the base rules. A language none of whose texts pass has no band.
    """
    orders = kneser_ney(stored(gram_counts(docs), "grams"))
    model = gather(orders)
    rated = stored(measure(docs, model), "rules")
    if not model.whole:
        rated = stored(with_rare(rated, orders[0]), "rated")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    quartiles = rated.where(~failed).groupBy("lang").agg(F.percentile_approx("surprise", [0.25, 0.5, 0.75], 10_000).alias("q"))
    reach = F.greatest(F.col("q")[2] - F.col("q")[0], F.lit(0.01)) * BAND
    bands = stored(quartiles.select(F.col("lang").alias("band_lang"), (F.col("q")[0] - reach).alias("low"), (F.col("q")[2] + reach).alias("high")), "bands")
    within = F.coalesce(F.col("surprise").between(F.col("low"), F.col("high")), F.lit(True))
    joined = rated.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & within).alias("kept"), "surprise", "low", "high")
