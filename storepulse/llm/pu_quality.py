"""Text quality from positive and unlabelled examples.

Good texts are known, bad ones need not be: a small network over a text's
statistics minimises the non-negative unbiased risk. Unlabelled web text stands
for bad text once the share of good texts in it, the class prior, is taken off.
Where that difference would turn negative (the network fits the known good texts
too closely), the step is taken in the opposite direction.

The unlabelled part is every text of the corpus. Texts with similar statistics are
gathered in cells, of which there is a fixed number whatever the size of the corpus;
a cell stands in training for as many texts as it holds. The class prior comes from
the same cells: where texts look most like known good ones, hardly any are bad.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.llm.columns import share_of, with_computed
from storepulse.llm.text_stats import SHARES, with_text_stats

#: About so many labelled rows, as numbers, are brought to the driver.
TRAINING_ROWS = 10_000
#: Standard deviations from the mean at which cells of similar texts end: at most 4 to the number of statistics.
CELL_EDGES = (-1.0, 0.0, 1.0)
#: Share of the known good texts that must look better than a threshold for the class prior to be read there.
LEAST_GOOD = 0.2


@dataclass(frozen=True)
class QualityModel:
    center: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    weights: np.ndarray
    offset: float

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        inner = np.tanh(_scaled(values, self.center, self.spread) @ self.hidden + self.hidden_bias)
        return inner @ self.weights + self.offset

    def score(self, values: np.ndarray) -> np.ndarray:
        """0 to 1 for rows of statistics in the order of ``SHARES``; good texts from 0.5 up."""
        return 1 / (1 + np.exp(-np.clip(self.log_odds(values), -30, 30)))


def _scaled(values: np.ndarray, center: np.ndarray, spread: np.ndarray) -> np.ndarray:
    return np.clip((values - center) / spread, -5, 5)


def train_quality(
    good: np.ndarray, unlabelled: np.ndarray, prior: float, weights: np.ndarray | None = None,
    *, hidden: int = 16, steps: int = 1500, rate: float = 0.01, seed: int = 3,
) -> QualityModel:
    """Minimise the non-negative risk with the sigmoid loss; ``prior`` is the share of good texts among the unlabelled.

    ``weights`` tells how many texts each unlabelled row stands for, one by default.
    """
    random, size = np.random.default_rng(seed), good.shape[1]
    weights = np.ones(len(unlabelled)) if weights is None else weights
    center = np.average(unlabelled, axis=0, weights=weights)
    spread = np.sqrt(np.average((unlabelled - center) ** 2, axis=0, weights=weights)) + 1e-3
    up_to = np.cumsum(weights) / weights.sum()
    good, unlabelled = _scaled(good, center, spread), _scaled(unlabelled, center, spread)
    values = [random.normal(0, 0.5, (size, hidden)), np.zeros(hidden), random.normal(0, 0.1, hidden), np.zeros(1)]
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]

    def gradients(rows: np.ndarray, slope: float) -> tuple[float, list[np.ndarray]]:
        """Mean of sigmoid(slope * output) over the rows, and its gradients."""
        inner = np.tanh(rows @ values[0] + values[1])
        loss = 1 / (1 + np.exp(-np.clip(slope * (inner @ values[2] + values[3]), -30, 30)))
        back = slope * loss * (1 - loss) / len(rows)
        through = back[:, None] * values[2] * (1 - inner**2)
        return float(loss.mean()), [rows.T @ through, through.sum(0), inner.T @ back, np.array([back.sum()])]

    for step in range(1, steps + 1):
        known = good[random.integers(0, len(good), 512)]
        other = unlabelled[np.minimum(np.searchsorted(up_to, random.random(512), side="right"), len(unlabelled) - 1)]
        _, missed = gradients(known, -1)  # good texts called bad
        as_bad, d_as_bad = gradients(known, 1)  # what good texts add to the risk of the unlabelled
        all_bad, d_all_bad = gradients(other, 1)
        if all_bad - prior * as_bad >= 0:
            total = [prior * m + u - prior * p for m, u, p in zip(missed, d_all_bad, d_as_bad, strict=True)]
        else:
            total = [prior * p - u for u, p in zip(d_all_bad, d_as_bad, strict=True)]
        for v, g, m, s in zip(values, total, mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return QualityModel(center, spread, values[0], values[1], values[2], float(values[3][0]))


def estimate_prior(good: np.ndarray, good_cells: np.ndarray, cells: np.ndarray, weights: np.ndarray, **options) -> float:
    """The share of good texts among the unlabelled, from known good ones alone.

    ``good_cells`` tells in which of the ``cells`` each good text lies. A network
    learns to tell half of the good texts from the unlabelled. Above any threshold
    lie a share of the other half and a share of the unlabelled; the second can't be
    less than the prior times the first, and comes close to it where bad texts are
    rare. So the smallest quotient is the estimate, chosen with an allowance for
    chance in both counts.
    """
    model = train_quality(good[::2], cells, 0.5, weights, **options)
    order = np.argsort(-model.log_odds(cells), kind="stable")
    held = np.bincount(good_cells[1::2] if len(good) > 1 else good_cells, minlength=len(cells))
    known, all_texts = np.cumsum(held[order]) / held.sum(), np.cumsum(weights[order]) / weights.sum()
    chance = np.sqrt(np.log(20) / (2 * held.sum())) + np.sqrt(np.log(20) / (2 * weights.sum()))
    enough = known >= LEAST_GOOD
    best = np.argmin((all_texts[enough] + chance) / known[enough])
    return float(np.clip(all_texts[enough][best] / known[enough][best], 0.01, 0.99))


def quality_stats(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics ``SHARES`` of every whole text of ``docs`` (doc_id, text); null counts as empty."""
    return with_text_stats(docs.select("doc_id", "text"), "stats").select("doc_id", *(f"stats.{c}" for c in SHARES))


def _cells(stats: DataFrame, good: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean statistics and number of texts of each cell of similar texts, and the cell of every row of ``good``, whose texts are in ``stats``."""
    moments = stats.agg(*(F.avg(c).alias(f"avg_{c}") for c in SHARES), *(F.stddev_pop(c).alias(f"dev_{c}") for c in SHARES)).first()
    code, of_good = F.lit(0).cast("long"), np.zeros(len(good), np.int64)
    for i, c in enumerate(SHARES):
        for edge in (moments[f"avg_{c}"] + e * moments[f"dev_{c}"] for e in CELL_EDGES):
            place = (len(CELL_EDGES) + 1) ** i
            code, of_good = code + F.when(F.col(c) > edge, place).otherwise(0), of_good + place * (good[:, i] > edge)
    rows = stats.groupBy(code.alias("cell")).agg(*(F.avg(c).alias(c) for c in SHARES), F.count("*").alias("texts")).toPandas().sort_values("cell")
    return rows[list(SHARES)].to_numpy(float), rows["texts"].to_numpy(float), np.searchsorted(rows["cell"].to_numpy(), of_good)


def learn_quality(stats: DataFrame, labels: DataFrame, *, max_rows: int = TRAINING_ROWS, **options) -> QualityModel:
    """Train from ``stats`` (see ``quality_stats``) and ``labels`` (doc_id, quality).

    Trusted positives are labelled rows with quality 1, about ``max_rows`` at most;
    other labels are not used. All texts are the unlabelled part. Without positives
    or texts, every text gets a score of 0.5.
    """
    chosen = share_of(labels.filter("quality = 1").select("doc_id").distinct(), "doc_id", max_rows)
    good = stats.join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", *SHARES])[list(SHARES)].to_numpy(float)
    if not len(good):
        zero = np.zeros(len(SHARES))
        return QualityModel(zero, zero + 1, np.zeros((len(SHARES), 1)), np.zeros(1), np.zeros(1), 0.0)
    cells, weights, good_cells = _cells(stats, good)
    return train_quality(good, cells, estimate_prior(good, good_cells, cells, weights, **options), weights, **options)


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5 up) for every row of ``stats`` (see ``quality_stats``)."""
    def scores(*columns):
        return model.score(np.array(columns, float).T.reshape(-1, len(SHARES))).tolist()

    scored = with_computed(stats.select("doc_id", *SHARES), "score", T.DoubleType(), list(SHARES), scores)
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
