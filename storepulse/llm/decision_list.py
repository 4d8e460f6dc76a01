"""Quality rules learned from labelled texts: an ordered list of threshold conjunctions.

Sequential covering learns one rule at a time. A rule grows, condition by
condition, on two thirds of the labelled rows that no earlier rule covers, is
pruned on the last third, and joins the list if it is precise enough there. The
finished list is a single Spark ``CASE WHEN`` expression over the columns of
``text_stats``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.columns import free_name, share_of
from storepulse.llm.text_stats import SHARES, with_text_stats

#: At most about this many labelled rows are brought to the driver, as numbers.
LABELLED_ROWS = 20_000
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


@dataclass(frozen=True)
class Rule:
    """Rejects texts for which every (statistic, sign, threshold) holds."""

    conditions: tuple[tuple[str, str, float], ...]
    precision: float

    def __str__(self) -> str:
        return " and ".join(f"{name} {sign} {at:.4g}" for name, sign, at in self.conditions)

    def column(self, stats: Column) -> Column:
        """The rule as a Spark condition over a struct column of statistics."""
        result = F.lit(True)
        for name, sign, at in self.conditions:
            result = result & (stats[name] >= at if sign == ">=" else stats[name] < at)
        return result


def _covers(values: np.ndarray, names: list[str], conditions) -> np.ndarray:
    covered = np.ones(len(values), bool)
    for name, sign, at in conditions:
        column = values[:, names.index(name)]
        covered &= column >= at if sign == ">=" else column < at
    return covered


def _grow(values: np.ndarray, bad: np.ndarray, names: list[str], cuts: int) -> list[tuple[str, str, float]]:
    """Add the condition with the largest information gain until only bad rows are covered."""
    conditions: list[tuple[str, str, float]] = []
    while bad.any() and not bad.all() and len(conditions) < 4:
        before, best = np.log2(bad.mean()), (0.0, None, None)
        for k, name in enumerate(names):
            column = values[:, k]
            for at in np.unique(np.quantile(column, np.linspace(0.01, 0.99, cuts))):
                high = column >= at
                for sign, covered in ((">=", high), ("<", ~high)):
                    hits = np.count_nonzero(bad & covered)
                    if hits:
                        gain = hits * (np.log2(hits / np.count_nonzero(covered)) - before)
                        if gain > best[0] + 1e-9:
                            best = (gain, (name, sign, float(at)), covered)
        if best[1] is None:
            break
        # A narrower threshold on the same statistic replaces the earlier one.
        conditions = [c for c in conditions if c[:2] != best[1][:2]] + [best[1]]
        values, bad = values[best[2]], bad[best[2]]
    return conditions


def fit_decision_list(
    values: np.ndarray, bad: np.ndarray, names: list[str], *, min_precision: float = 0.9, min_covered: int = 5, cuts: int = 60
) -> list[Rule]:
    """Rules that reject rows marked in ``bad``; empty if no precise rule exists or one class is absent."""
    rules: list[Rule] = []
    values, bad = np.asarray(values, float), np.asarray(bad, bool)
    while bad.any():
        part = np.arange(len(bad)) % 3 == 2
        conditions = _grow(values[~part], bad[~part], names, cuts)
        # Prune: drop final conditions while that doesn't lower (bad - good) / covered on the rows held back.
        score = lambda c: (np.mean(2.0 * bad[part & m] - 1) if (part & (m := _covers(values, names, c))).any() else -1.0)
        while len(conditions) > 1 and score(conditions[:-1]) >= score(conditions):
            conditions = conditions[:-1]
        covered = _covers(values, names, conditions)
        held = covered & part
        if not conditions or held.sum() < min_covered or bad[held].mean() < min_precision:
            break
        rules.append(Rule(tuple(conditions), float(bad[held].mean())))
        values, bad = values[~covered], bad[~covered]
    return rules


def learn_quality_rules(docs: DataFrame, labels: DataFrame, *, max_rows: int = LABELLED_ROWS, **options) -> list[Rule]:
    """Learn rules from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality: 0 is bad).

    Uses a fixed sample of about ``max_rows`` labelled rows. Rows with a null
    label are left out; without labelled rows the list is empty.
    """
    chosen = share_of(labels.filter("quality IS NOT NULL").select("doc_id", "quality"), "doc_id", max_rows)
    rows = with_text_stats(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "stats")
    table = rows.select("doc_id", "quality", "stats.*").toPandas().sort_values(["doc_id", "quality"], kind="stable")
    return fit_decision_list(table[list(SHARES)].to_numpy(), table["quality"].to_numpy() == 0, list(SHARES), **options)


def rejected_by(rules: list[Rule], stats: Column) -> Column:
    """The first rule that rejects a row, as text; null if none does."""
    result = F.lit(None).cast("string")
    for rule in reversed(rules):
        result = F.when(rule.column(stats), F.lit(str(rule))).otherwise(result)
    return result


def base_failed(stats: Column) -> Column:
    """True for texts of fewer than ten words or with over a fifth of their words in repeated five-word windows."""
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"])


def judge_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Statistics and verdict for every whole text.

    Returns one row per row of ``docs``: doc_id, the counts of the text,
    ``base_failed``, ``kept`` and ``rule``, the learned rule that rejected it.
    Null and empty texts have no words, so they fail the base rule.
    """
    s = F.col("stats")
    return with_text_stats(docs.select("doc_id", "text"), "stats").select(
        "doc_id", s["n_words"].alias("n_words"), s["word_chars"].alias("word_chars"), s["n_symbols"].alias("n_symbols"),
        s["n_dup_lines"].alias("n_dup_lines"), s["n_repeat_words"].alias("n_repeat_words"),
        base_failed(s).alias("base_failed"),
        (~base_failed(s) & rejected_by(rules, s).isNull()).alias("kept"), rejected_by(rules, s).alias("rule"),
    )


def keep_good_texts(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs``, with all their columns, that pass the base rule and every learned rule."""
    name = free_name(docs, "text_stats")
    s = F.col(name)
    return with_text_stats(docs, name).filter(~base_failed(s) & rejected_by(rules, s).isNull()).drop(name)
