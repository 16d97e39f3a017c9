"""Quality rules whose thresholds come with a bound on how many good documents they reject."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.columns import unused
from cartlens.sources.workspace import checkpoint_root

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8
STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long"

#: What the rules measure, each in thousandths; a document is rejected above a rule's cutoff.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}
#: Cutoffs from mild to strict, one for each rule.
LADDER = (
    {"symbols": 300, "capitals": 700, "repeated_lines": 900},
    {"symbols": 200, "capitals": 600, "repeated_lines": 800},
    {"symbols": 150, "capitals": 500, "repeated_lines": 700},
    {"symbols": 100, "capitals": 400, "repeated_lines": 600},
    {"symbols": 75, "capitals": 350, "repeated_lines": 550},
    {"symbols": 50, "capitals": 300, "repeated_lines": 500},
)


@dataclass(frozen=True)
class RiskPolicy:
    """What the thresholds guarantee.

    With probability ``1 - error`` over the labelled documents, in every
    stratum at most the share ``max_false_rejection`` of good documents that
    pass the base rule is rejected. ``ladder`` holds the cutoffs tried, from
    mild to strict. ``strata`` are languages with thresholds of their own; all
    others share one stratum.
    """

    max_false_rejection: float = 0.01
    error: float = 0.05
    ladder: Sequence[Mapping[str, int]] = LADDER
    strata: Sequence[str] = ("de", "en", "es", "fr")


@dataclass(frozen=True)
class Thresholds:
    """Cutoffs in thousandths by stratum and rule; a stratum without an entry rejects nothing."""

    cutoffs: dict[str, Mapping[str, int]] = field(default_factory=dict)
    policy: RiskPolicy = RiskPolicy()


def repeated_window_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words (a power of two) found more than once."""
    n = len(words)
    if n <= window:
        return 0
    index: dict[bytes, int] = {}
    runs = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, n)
    step = 1
    while step < window:
        values, runs = np.unique(runs[:-step] * (runs.max() + 1) + runs[step:], return_inverse=True)
        if len(values) == len(runs):
            return 0
        step *= 2
    starts = np.flatnonzero(np.bincount(runs)[runs] > 1)
    cover = np.zeros(n + 1, np.int64)
    cover[starts] += 1
    cover[starts + window] -= 1
    return int((cover.cumsum() > 0).sum())


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The counts named in STATISTICS; words are runs without ASCII white space."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(raw.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(lines),
        len(raw) - len(raw.translate(None, CAPITALS)),
    )


def statistics(text: str) -> Column:
    """The counts of a text column as a struct."""
    names = [x.split()[0] for x in STATISTICS.split(", ")]

    @F.pandas_udf(STATISTICS)
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t) for t in texts], columns=names, dtype="int64")

    return counted(text)


def base_failed(stats: str) -> Column:
    """Too few words, or over 30 % of the words in repeated runs."""
    s = F.col(stats)
    return (s["n_words"] < 20) | (100 * s["n_repeat_words"] > 30 * s["n_words"])


def rule_value(stats: str, rule: str) -> Column:
    part, whole = RULES[rule]
    return F.coalesce(F.floor(1000 * F.col(stats)[part] / F.nullif(F.col(stats)[whole], F.lit(0))), F.lit(0))


def stratum(lang: str, policy: RiskPolicy) -> Column:
    return F.when(F.col(lang).isin(list(policy.strata)), F.col(lang)).otherwise("other")


def chance_of_so_few(failures: int, trials: int, rate: float) -> float:
    """Exact binomial probability of at most ``failures`` in ``trials`` at ``rate``.

    It is at most e exactly if the Clopper-Pearson upper bound of the rate, wrong with probability e, is at most ``rate``.
    """
    ways = [math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1) for k in range(failures + 1)]
    return min(1.0, math.fsum(math.exp(w + k * math.log(rate) + (trials - k) * math.log1p(-rate)) for k, w in enumerate(ways)))


def pass_together(chances: Mapping[str, float], error: float) -> list[str]:
    """The names that pass Holm's correction: the smallest chance has to be at most error / n, the next error / (n - 1), and so on."""
    passed: list[str] = []
    for name in sorted(chances, key=lambda s: (chances[s], s)):
        if chances[name] > error / (len(chances) - len(passed)):
            break
        passed.append(name)
    return passed


def fit_thresholds(measured: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()) -> Thresholds:
    """Cutoffs for the rules from ``measured`` (doc_id, lang, stats) and ``labels`` (doc_id, quality 0/1).

    The ladder of cutoffs is fixed in advance, so all good documents test it.
    Each step is tested in all strata together, with Holm's correction, from the
    mildest step on; steps in a fixed order need no correction of their own. A
    stratum takes the last step that it passed. The first step that some stratum
    fails is the last one tested, as the allowed error is then used up. Strata
    with too few good documents to pass even without a rejection take no part.
    Documents labelled both ways count as not good. Only counts by stratum and
    step come to the driver.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    rows = measured.where(~base_failed("stats")).join(good, "doc_id")
    rejected = [F.count_if(breaks("stats", cutoffs)).alias(f"rejected_{i}") for i, cutoffs in enumerate(policy.ladder)]
    tested = rows.groupBy(stratum("lang", policy).alias("stratum")).agg(F.count(F.lit(1)).alias("n"), *rejected).collect()
    counts = {r["stratum"]: r for r in sorted(tested, key=lambda r: r["n"])}
    while counts:
        at_best = {s: chance_of_so_few(0, r["n"], policy.max_false_rejection) for s, r in counts.items()}
        if len(pass_together(at_best, policy.error)) == len(counts):
            break
        del counts[next(iter(counts))]
    chosen: dict[str, Mapping[str, int]] = {}
    for i, cutoffs in enumerate(policy.ladder):
        chances = {s: chance_of_so_few(r[f"rejected_{i}"], r["n"], policy.max_false_rejection) for s, r in counts.items()}
        passed = pass_together(chances, policy.error)
        chosen |= dict.fromkeys(passed, cutoffs)
        if len(passed) < len(counts):
            break
    return Thresholds(chosen, policy)


def breaks(stats: str, cutoffs: Mapping[str, int]) -> Column:
    """Whether a document is beyond the cutoff of some rule."""
    over = F.lit(False)
    for rule, cutoff in cutoffs.items():
        over = over | (rule_value(stats, rule) > cutoff)
    return over


def verdict(stats: str, lang: str, thresholds: Thresholds) -> Column:
    """Whether a document passes the base rule and the fitted rules of its stratum."""
    kept = ~base_failed(stats)
    for name, cutoffs in thresholds.cutoffs.items():
        kept = kept & ~((stratum(lang, thresholds.policy) == name) & breaks(stats, cutoffs))
    return kept


def measure(documents: DataFrame) -> DataFrame:
    """(doc_id, lang, stats) for every row, kept on shared storage because texts are costly to count."""
    checkpoint_root(documents.sparkSession)
    return documents.select("doc_id", "lang", statistics("text").alias("stats")).checkpoint()


def quality_report(documents: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()) -> DataFrame:
    """Counts, base rule and verdict for every row of ``documents`` (doc_id, text, lang).

    Null and empty texts have no words and fail the base rule. Repeated rows
    are judged alike. Without enough labelled documents for the guarantee, a
    stratum keeps everything that passes the base rule.
    """
    measured = measure(documents)
    thresholds = fit_thresholds(measured, labels, policy)
    return measured.select(
        "doc_id", "stats.*", base_failed("stats").alias("base_failed"), verdict("stats", "lang", thresholds).alias("kept")
    )


def keep_good(documents: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()) -> DataFrame:
    """The rows of ``documents`` that pass, with all their columns."""
    thresholds = fit_thresholds(measure(documents), labels, policy)
    (stats,) = unused(documents, "stats")
    return documents.withColumn(stats, statistics("text")).where(verdict(stats, "lang", thresholds)).drop(stats)
