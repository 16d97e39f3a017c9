"""Language identification: the language family first, then the languages within it."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
FEATURES = 4096
#: Families of closely related languages; a language that is not listed is a family of its own.
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "fr": "romance", "es": "romance", "it": "romance", "pt": "romance", "ro": "romance", "ca": "romance",
    "ru": "slavic", "uk": "slavic", "pl": "slavic", "cs": "slavic", "bg": "slavic", "sk": "slavic",
}


@dataclass(frozen=True)
class LanguageModel:
    """Linear separators over n-gram features, each with its intercept last.

    ``families``: one against the rest for each family. ``languages``: for each
    family, one separator for every two of its languages, positive for the first.
    """

    members: dict[str, list[str]]
    families: dict[str, np.ndarray]
    languages: dict[str, dict[tuple[str, str], np.ndarray]]


def ngram_features(text: str) -> np.ndarray:
    """Hashed counts of the byte trigrams of the whole lower-case text, scaled to length one."""
    raw = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    if len(raw) < 3:
        return np.zeros(FEATURES, np.float32)
    grams = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761)
    counts = np.bincount(grams >> np.uint32(20), minlength=FEATURES).astype(np.float32)
    return counts / np.linalg.norm(counts)


def linear_svm(x: np.ndarray, y: np.ndarray, ridge: float = 0.01, steps: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, for ``y`` of -1 and 1.

    Newton's method on the rows' inner products: each step solves for the rows
    inside the margin, until these no longer change.
    """
    products = x @ x.T
    inside, alpha = np.ones(len(x), bool), np.zeros(len(x))
    for _ in range(steps):
        alpha = np.zeros(len(x))
        alpha[inside] = np.linalg.solve(products[np.ix_(inside, inside)] + ridge * np.eye(inside.sum()), y[inside])
        before, inside = inside, y * (products @ alpha) < 1
        if np.array_equal(before, inside):
            break
    return (alpha @ x).astype(np.float32)


def fit_languages(labelled: DataFrame, families: Mapping[str, str] = FAMILIES, sample: int = 3000) -> LanguageModel:
    """Learn from ``labelled`` (text, lang); rows without a text or language are ignored.

    About ``sample`` distinct texts, as many of each language as possible, are
    picked by their hash. Copies of a text count once, and only the features of
    the picked texts come to the driver, so training does not grow with the table.
    """
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select(F.xxhash64("text").alias("hash"), "lang", "text")
    counts = {r["lang"]: max(1, r["n"]) for r in known.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n")).collect()}
    members: dict[str, list[str]] = {}
    for lang in sorted(counts):
        members.setdefault(families.get(lang, lang), []).append(lang)
    if len(counts) < 2:
        return LanguageModel(members, {}, {})
    place = F.pmod(F.col("hash"), F.lit(1 << 40)) / (1 << 40)
    picked = F.lit(False)
    for lang, n in counts.items():
        picked = picked | ((F.col("lang") == lang) & (place < sample / len(counts) / n))
    rows = text_features(known.where(picked)).collect()
    x = np.stack([np.r_[np.frombuffer(r["features"], np.float32), np.float32(1)] for r in rows]) if rows else np.zeros((0, FEATURES + 1))
    spoken = np.array([r["lang"] for r in rows], object)

    def separator(among: list[str], positive: list[str]) -> np.ndarray:
        of = np.isin(spoken, among)
        return linear_svm(x[of], np.where(np.isin(spoken[of], positive), 1.0, -1.0))

    of_family = {f: separator(sorted(counts), langs) for f, langs in members.items()} if len(members) > 1 else {}
    of_language = {f: {(a, b): separator([a, b], [a]) for a, b in combinations(langs, 2)} for f, langs in members.items()}
    return LanguageModel(members, of_family, of_language)


def text_features(texts: DataFrame) -> DataFrame:
    """(hash, lang, features) once for each hash and language of ``texts`` (hash, lang, text).

    Each task already leaves out copies, so few are left to bring together.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in batches:
            new = []
            for key, text in zip(zip(batch["hash"], batch["lang"]), batch["text"]):
                if key not in seen:
                    seen.add(key)
                    new.append((*key, ngram_features(text).tobytes()))
            yield pd.DataFrame(new, columns=["hash", "lang", "features"])

    return texts.mapInPandas(measure, "hash long, lang string, features binary").dropDuplicates(["hash", "lang"])


def predict_language(model: LanguageModel, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(language, score from 0 to 1) for each row of features."""
    x = np.hstack([features, np.ones((len(features), 1), np.float32)])
    names = list(model.members)
    margins = np.stack([x @ model.families[f] for f in names], 1) if model.families else np.zeros((len(x), 1))
    chosen = margins.argmax(1)
    score = _sigmoid(margins.max(1)) if model.families else np.ones(len(x))
    langs = np.empty(len(x), object)
    for i, family in enumerate(names):
        rows = np.flatnonzero(chosen == i)
        members = model.members[family]
        votes = np.zeros((len(rows), len(members)))
        for (a, b), w in model.languages.get(family, {}).items():
            p = _sigmoid(x[rows] @ w)
            votes[:, members.index(a)] += p
            votes[:, members.index(b)] += 1 - p
        langs[rows] = np.array(members, object)[votes.argmax(1)]
        if len(members) > 1:
            score[rows] *= votes.max(1) / (len(members) - 1)
    return langs, score


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-4 * np.clip(margin.astype(np.float64), -20, 20)))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row, from its whole text alone.

    A null text, one without letters, and any text if no language was learned
    are ``und`` with score 0. Repeated rows get equal results.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        langs, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        written = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        if written and model.members:
            features = np.stack([ngram_features(texts.iloc[i]) for i in written])
            langs[written], scores[written] = predict_language(model, features)
        return pd.DataFrame({"lang_pred": langs, "score": scores})

    return documents.select("doc_id", predicted("text").alias("p")).select("doc_id", "p.*")
