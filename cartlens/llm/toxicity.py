"""Toxicity categories, predicted one after another by a chain of linear models."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: English words that tell two kinds of abuse apart within texts labelled as toxic.
CATEGORY_WORDS = {
    "insult": ["idiot", "moron", "loser", "clown", "fool", "jerk", "imbecile"],
    "contempt": ["trash", "scum", "worthless", "pathetic", "disgusting", "stupid", "garbage"],
}
#: The chain's order; each category's model sees the probabilities of those before it.
CATEGORIES = ("insult", "contempt", "toxic")
STEM = 5


@dataclass(frozen=True)
class ToxicityChain:
    """Stems with their column, and for each category the weights of stems and earlier categories, intercept last."""

    stems: dict[str, int]
    models: dict[str, np.ndarray]


def stem_counts(text: str | None) -> Counter[str]:
    """How often each word stem (its first letters) occurs in the whole text."""
    return Counter(w[:STEM] for w in re.findall(r"[^\W\d_]+", (text or "").lower()))


def stem_rates(texts: Sequence[str | None], stems: dict[str, int]) -> np.ndarray:
    """For each text the percentage of its words that have each stem."""
    rates = np.zeros((len(texts), len(stems)), np.float32)
    for i, text in enumerate(texts):
        counts = stem_counts(text)
        total = counts.total()
        for stem in counts.keys() & stems.keys():
            rates[i, stems[stem]] = 100 * counts[stem] / total
    return rates


def labelled_sample(documents: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """(text, insult, contempt, toxic) of about ``per_class`` toxic and as many other documents, each category 0 or 1.

    A document is toxic if any of its labels says so, and belongs to a kind of
    abuse if it also has a word of that kind. Labels are picked by a hash of
    their doc_id before they meet the texts, so this small list is broadcast
    and no text is shuffled.
    """
    marked = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, per_class / sizes.get(1, 1)).otherwise(per_class / sizes.get(0, 1))
    picked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000 < share)
    kinds = [
        (F.col("toxic") * F.col("text").rlike(rf"(?i)\b({'|'.join(words)})\b").cast("int")).alias(kind)
        for kind, words in CATEGORY_WORDS.items()
    ]
    return documents.where("text is not null").select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", *kinds, "toxic")


def fit_toxicity_chain(
    documents: DataFrame, labels: DataFrame, per_class: int = 4000, n_stems: int = 256, folds: int = 3
) -> ToxicityChain:
    """Fit one logistic model per category of CATEGORIES on ``documents`` with ``labels`` (doc_id, toxic 0/1).

    About ``per_class`` toxic and as many other documents are used. The stems are those that toxic documents have more often by the
    largest margin, if it is over four standard errors. A later model is trained on earlier categories'
    probabilities from models that did not see the document (out of fold), as
    it will meet them in new texts. This sample, whose size does not depend on the
    table's, is all that comes to the driver.
    """
    picked = labelled_sample(documents, labels, per_class).persist()
    n = {r["toxic"]: r["count"] for r in picked.groupBy("toxic").count().collect()}
    if len(n) < 2:
        picked.unpersist()
        return ToxicityChain({}, {})

    def count_stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[toxic].update(stem_counts(text).keys())
        rows = [(s, seen[1][s], seen[0][s]) for s in seen[0].keys() | seen[1].keys()]
        yield pd.DataFrame(rows, columns=["stem", "toxic", "other"])

    n1, n0 = n[1], n[0]
    contrast = F.col("toxic") / n1 - F.col("other") / n0
    share = (F.col("toxic") + F.col("other")) / (n1 + n0)
    chance = F.sqrt(share * (1 - share) * (1 / n1 + 1 / n0))
    chosen = (
        picked.select("text", "toxic").mapInPandas(count_stems, "stem string, toxic long, other long")
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where(contrast > 4 * chance).orderBy(contrast.desc(), "stem").limit(n_stems).collect()
    )
    stems = {r["stem"]: i for i, r in enumerate(chosen)}

    rows = picked.collect()
    picked.unpersist()
    x = stem_rates([r["text"] for r in rows], stems)
    fold = np.array([zlib.crc32(r["text"].encode()) % folds for r in rows])
    return ToxicityChain(stems, fit_chain(x, {c: np.array([r[c] for r in rows]) for c in CATEGORIES}, fold))


def fit_chain(x: np.ndarray, categories: dict[str, np.ndarray], fold: np.ndarray) -> dict[str, np.ndarray]:
    """One model for each category; a row's features grow by out-of-fold probabilities of the earlier ones."""
    x, models = x.astype(np.float64), {}
    for category, y in categories.items():
        models[category] = logistic_regression(x, y)
        seen = np.zeros(len(x))
        for held_out in np.unique(fold):
            out = fold == held_out
            seen[out] = _probability(x[out], logistic_regression(x[~out], y[~out]))
        x = np.hstack([x, seen[:, None]])
    return models


def logistic_regression(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights, intercept last, by Newton's method; without both outcomes the outcome seen is certain."""
    if len(np.unique(y)) < 2:
        return np.r_[np.zeros(x.shape[1]), 50.0 if len(y) and y[0] else -50.0]
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.r_[np.full(x.shape[1] - 1, ridge), 1e-6]
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curvature = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty)
        weights -= np.linalg.solve(curvature, x.T @ (p - y) + penalty * weights)
    return weights


def _probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -50, 50)))


def predict_chain(chain: ToxicityChain, rates: np.ndarray) -> np.ndarray:
    """Probability of each category in chain order, one row a text."""
    x = rates.astype(np.float64)
    for weights in chain.models.values():
        x = np.hstack([x, _probability(x, weights)[:, None]])
    return x[:, rates.shape[1] :]


def score_toxicity(documents: DataFrame, chain: ToxicityChain, threshold: float = 0.5) -> DataFrame:
    """(doc_id, p_insult, p_contempt, p_toxic, toxic) for every row, from its whole text.

    Null and empty texts, and any text without a fitted chain, have
    probabilities 0 and are not toxic. Repeated rows get equal results.
    """
    names = [f"p_{c}" for c in CATEGORIES]

    @F.pandas_udf(", ".join(f"{n} double" for n in names))
    def scored(texts: pd.Series) -> pd.DataFrame:
        scores = np.zeros((len(texts), len(names)))
        written = np.array([bool(t) for t in texts])
        if chain.models and written.any():
            scores[written] = predict_chain(chain, stem_rates(texts[written].tolist(), chain.stems))
        return pd.DataFrame(scores, columns=names)

    out = documents.select("doc_id", scored("text").alias("p")).select("doc_id", "p.*")
    return out.withColumn("toxic", F.col("p_toxic") >= threshold)
