"""Document quality from text evidence and the record of the document's site.

A classifier judges each text. Its verdicts are averaged for each site and each
section (first path level) of a site. A site's mean is shrunk toward the global
mean, a section's toward its site's, the more the fewer documents it has. The
result shifts the documents' own evidence, as a prior would.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from copurchase.llm.logistic import fit
from copurchase.llm.storage import stored

#: Labelled documents that the text classifier is fitted on, at most.
TRAINED_ON = 20_000
#: A source may be a web address; its site is the host, its section the first folder.
ADDRESS = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?#]*)/?([^/?#]*)"
SYMBOLS = b"#*$%&|<>!=_{}[]^~\\"
CAPITALS, DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
ACCENTED_CAPITALS = "ÀÂÄÇÈÉÊÍÑÓÔÖÚÜ"


@dataclass
class QualityModel:
    weights: list[float]
    base: float
    sections: DataFrame


def features(text: str | None) -> tuple[float, ...]:
    """Shares that tell junk from prose; for null and empty texts only the fifth is set."""
    text = text or ""
    data = text.encode()
    words, size = data.split(), max(1, len(text))
    n = max(1, len(words))
    of = lambda chars: len(data) - len(data.translate(None, chars))
    return (
        of(SYMBOLS) / size * 20,
        (of(CAPITALS) + sum(map(text.count, ACCENTED_CAPITALS))) / size * 5,
        of(DIGITS) / size * 10,
        # Long texts repeat words by nature: the share is set against the expected growth of a vocabulary.
        min(len(set(words)) / n**0.8, 2.0),
        0.0 if text else 1.0,
        len(text) / n / 10,
    )


@F.pandas_udf(ArrayType(DoubleType()))
def measured(texts: pd.Series) -> pd.Series:
    return texts.map(features)


def evidence(text: Column, weights: list[float]) -> Column:
    """The classifier's log-odds of good quality."""
    *slopes, base = weights

    @F.pandas_udf("double")
    def odds(texts: pd.Series) -> pd.Series:
        rows = np.array([features(t) for t in texts], float).reshape(-1, len(slopes))
        return pd.Series(np.clip(rows @ np.array(slopes) + base, -12.0, 12.0))

    return odds(text)


def chance(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


def log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_columns(source: Column) -> tuple[Column, Column]:
    source = F.coalesce(source.cast("string"), F.lit(""))
    return F.regexp_extract(source, ADDRESS, 1).alias("site"), F.regexp_extract(source, ADDRESS, 2).alias("section")


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit text weights on labelled rows and posteriors of sites and sections on all ``docs``.

    ``docs`` has ``doc_id``, ``text``, ``source``; ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1; of several the least counts, null ones don't).
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINED_ON), "labels")
    taught = docs.select("doc_id", "text").join(known, "doc_id").select(measured("text"), F.col("quality").cast("double"))
    rows = np.array([(*found, label) for found, label in taught.collect()], float).reshape(-1, 7)
    # Both outcomes weigh alike, so that rare junk is learnt too; the intercept then gets the real shares back.
    good = rows[:, -1] > 0.5
    n = max(1, len(rows))
    balance = np.where(good, 0.5 * n / max(1, good.sum()), 0.5 * n / max(1, (~good).sum()))
    weights = fit(rows[:, :-1], rows[:, -1], balance, ridge=0.1)
    weights[-1] += np.log((good.sum() + 1) / ((~good).sum() + 1))

    site, section = site_columns(F.col("source"))
    judged = docs.select(site, section, chance(evidence(F.col("text"), list(weights))).alias("p"))
    by_section = stored(judged.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("p").alias("good")), "sections")
    by_site = by_section.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("good").alias("site_good"))
    total = by_site.agg(F.sum("site_good") / F.sum("site_n"), F.sum("site_n"), F.count("*")).first()
    base = min(max(total[0] if total[0] is not None else 0.5, 0.001), 0.999)
    spread = by_site.agg(F.sum(F.col("site_n") * F.pow(F.col("site_good") / F.col("site_n") - base, 2)) / F.sum("site_n")).first()[0] or 0.0
    # What chance alone makes sites differ by is not evidence of good and bad sites.
    own = max(spread - base * (1 - base) * total[2] / max(1, total[1] or 0), 1e-4)
    prior = float(np.clip(base * (1 - base) / own - 1, 5, 1_000))
    site_mean = (F.col("site_good") + prior * base) / (F.col("site_n") + prior)
    section_mean = (F.col("good") + prior * site_mean) / (F.col("n") + prior)
    sections = stored(by_section.join(by_site, "site").select("site", "section", site_mean.alias("site_quality"), section_mean.alias("section_quality")), "posteriors")
    return QualityModel([float(w) for w in weights], base, sections)


def judge(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All rows of ``docs`` as ``row`` (a struct), with ``site``, ``section``, ``text_quality``,
    ``section_quality``, ``quality`` (the posterior) and ``kept`` (quality of at least one half).

    An empty or null text is judged like any other, from its features and its site. A section
    that the model does not know has its site's posterior, an unknown site the global mean.
    """
    site, section = site_columns(F.col("source"))
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), site, section, evidence(F.col("text"), model.weights).alias("odds"))
    sites = model.sections.groupBy("site").agg(F.first("site_quality").alias("of_site"))
    known = docs.select(site, section).distinct().join(model.sections, ["site", "section"], "left").join(sites, "site", "left")
    known = known.select("site", "section", F.coalesce("section_quality", "of_site", F.lit(model.base)).alias("section_quality"))
    met = own.join(stored(known, "sections"), ["site", "section"])
    clipped = F.greatest(F.least("section_quality", F.lit(0.999)), F.lit(0.001))
    whole = F.col("odds") + log_odds(clipped) - float(np.log(model.base / (1 - model.base)))
    return met.select("row", "site", "section", chance(F.col("odds")).alias("text_quality"), "section_quality", chance(whole).alias("quality"), (whole >= 0).alias("kept"))
