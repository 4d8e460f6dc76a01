"""Toxicity scores from a small convolutional text classifier, trained in numpy.

Words are hashed and looked up in a table of embeddings. Filters over one, two
and three neighbouring words keep their largest response anywhere in the text
(max pooling), so a single insult counts the same in a short and in a very long
text. The decision threshold is calibrated for each language, which is guessed
from the text's own function words.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.llm.columns import share_of, with_computed

WORD = re.compile(r"[^\W\d_]+")
#: At most about this many labelled texts are brought to the driver for training.
TRAINING_ROWS = 4_000
WIDTHS = (1, 2, 3)
#: Texts are scanned in stretches of so many words, which bounds memory for very long ones.
STRETCH = 50_000
REMEMBERED_WORDS = 300_000
STEM = 5
#: Toxic texts are few; each counts as so many others in training. Thresholds are calibrated afterwards.
POSITIVE_WEIGHT = 4

#: Frequent function words of the languages with thresholds of their own.
FUNCTION_WORDS = {
    "en": "the of and to in is that it was with by",
    "de": "der die und das ist nicht ein zu mit den von",
    "fr": "le les des et du un une est qui dans pour",
    "es": "el los las que en y por una del con al",
}
LANGUAGES = ("other", *FUNCTION_WORDS)
_LANGUAGE_OF = {w: i for i, words in enumerate(FUNCTION_WORDS.values(), 1) for w in words.split()}


def _hashes(word: str) -> tuple[int, int]:
    """Hash of a word, and of its first letters, which stand in for words that are too rare to learn."""
    return crc32(word.encode()), crc32(b"^" + word[:STEM].encode())


class WordRows(dict):
    """Embedding row by word: its own, else that of its first letters, else row 0."""

    def __init__(self, hashes: np.ndarray):
        self._rows = {int(h): i for i, h in enumerate(hashes, 1)}

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        own, stem = _hashes(word)
        self[word] = row = self._rows.get(own) or self._rows.get(stem, 0)
        return row

    def of(self, text: str | None) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, WORD.findall((text or "").lower())), np.int32)


@dataclass
class ToxicityModel:
    hashes: np.ndarray  # hashes of words and first letters with an embedding of their own
    #: By width: for each place in the filter, the response of every filter to every embedding row.
    responses: list[np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    offset: float
    thresholds: np.ndarray  # log-odds at which a text counts as toxic, by index in LANGUAGES
    _rows: WordRows | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_rows": None}

    def pooled(self, rows: np.ndarray) -> np.ndarray:
        """Largest response of each filter in one text."""
        filters = self.biases.size // len(WIDTHS)
        best = np.full((len(WIDTHS), filters), -np.inf, np.float32)
        padded = np.concatenate([rows, np.zeros(max(WIDTHS) - 1, np.int32)]) if len(rows) else np.zeros(max(WIDTHS), np.int32)
        ends = len(padded) - max(WIDTHS) + 1
        for start in range(0, ends, STRETCH):
            stop = min(start + STRETCH, ends)
            for k, table in enumerate(self.responses):
                total = table[0][padded[start:stop]]
                for j in range(1, len(table)):
                    total += table[j][padded[start + j : stop + j]]
                np.maximum(best[k], total.max(axis=0), out=best[k])
        return best.ravel() + self.biases

    def log_odds(self, text: str | None) -> tuple[float, int]:
        """Log-odds of being toxic, and the index of the guessed language."""
        if self._rows is None:
            self._rows = WordRows(self.hashes)
            language = {int(h): _LANGUAGE_OF[w] for w in _LANGUAGE_OF for h in [crc32(w.encode())]}
            self._language = np.array([0] + [language.get(int(h), 0) for h in self.hashes])
        rows = self._rows.of(text)
        votes = np.bincount(self._language[rows], minlength=len(LANGUAGES))[1:]
        return float(self.pooled(rows) @ self.weights + self.offset), int(votes.argmax() + 1) if votes.any() else 0

    def score(self, text: str | None) -> float:
        """0 to 1; 0.5 is the threshold of the text's language."""
        odds, language = self.log_odds(text)
        return float(1 / (1 + np.exp(-np.clip(odds - self.thresholds[language], -30, 30))))


class _Adam:
    def __init__(self, values: list[np.ndarray], rate: float):
        self.values, self.rate, self.step = values, rate, 0
        self.mean, self.square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]

    def update(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        for value, g, m, s in zip(self.values, gradients, self.mean, self.square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            value -= self.rate * (m / (1 - 0.9**self.step)) / (np.sqrt(s / (1 - 0.99**self.step)) + 1e-8)


def train_toxicity(
    texts: list[str | None], toxic: np.ndarray, *, dimensions: int = 8, filters: int = 6, epochs: int = 8, min_share: tuple[float, float] = (0.02, 0.002), seed: int = 7
) -> ToxicityModel:
    """Fit the classifier. Four fifths of the rows set the weights, the others the thresholds.

    With one class only, the model gives every text the share of that class.
    """
    toxic, random = np.asarray(toxic, np.float32), np.random.default_rng(seed)
    hashes = _vocabulary(texts, min_share)
    lookup, width = WordRows(hashes), max(WIDTHS)
    pad = np.zeros(width - 1, np.int32)
    rows = [np.concatenate([r, pad]) if len(r := lookup.of(t)) else np.zeros(width, np.int32) for t in texts]
    # Small embeddings keep words that training says nothing about from responding.
    embed = random.normal(0, 0.02, (len(hashes) + 1, dimensions)).astype(np.float32)
    embed[0] = 0
    conv = [random.normal(0, 0.5, (k, dimensions, filters)).astype(np.float32) for k in WIDTHS]
    biases = np.zeros(len(WIDTHS) * filters, np.float32)
    weights = np.full(len(WIDTHS) * filters, 0.3, np.float32)
    base = float(np.clip(toxic.mean() if len(toxic) else 0.5, 1e-3, 1 - 1e-3))
    offset = np.array([np.log(base / (1 - base))], np.float32)
    fit = np.flatnonzero(np.arange(len(rows)) % 5 != 4) if 0 < toxic.sum() < len(toxic) else np.zeros(0, np.int64)
    adam = _Adam([embed, *conv, biases, weights, offset], 0.02)
    for _ in range(epochs):
        random.shuffle(fit)
        for batch in np.array_split(fit, max(1, len(fit) // 64)) if len(fit) else ():
            joined = np.concatenate([rows[i] for i in batch])
            bounds = np.cumsum([0] + [len(rows[i]) for i in batch])
            vectors = embed[joined]
            pooled, peaks = [], []
            for k, kernel in zip(WIDTHS, conv, strict=True):
                ends = len(joined) - k + 1
                response = sum(vectors[j : j + ends] @ kernel[j] for j in range(k))
                peak = np.array([a + response[a : b - width + 1].argmax(axis=0) for a, b in zip(bounds, bounds[1:], strict=False)])
                peaks.append(peak)
                pooled.append(response[peak, np.arange(filters)])
            active = np.concatenate(pooled, axis=1) + biases
            error = 1 / (1 + np.exp(-(active @ weights + offset[0]))) - toxic[batch]
            error *= np.where(toxic[batch] > 0, POSITIVE_WEIGHT, 1) / len(batch)
            back = error[:, None] * weights
            d_embed, d_conv = np.zeros_like(embed), []
            for n, (k, kernel) in enumerate(zip(WIDTHS, conv, strict=True)):
                own, d_kernel = back[:, n * filters : (n + 1) * filters], np.zeros_like(kernel)
                for j in range(k):
                    at = joined[peaks[n] + j]  # documents x filters
                    d_kernel[j] = np.einsum("bfd,bf->df", embed[at], own)
                    np.add.at(d_embed, at, own[:, :, None] * kernel[j].T[None])
                d_conv.append(d_kernel + 1e-4 * kernel)
            d_embed += 1e-5 * embed
            d_embed[0] = 0
            adam.update([d_embed, *d_conv, back.sum(0), active.T @ error + 1e-4 * weights, np.array([error.sum()], np.float32)])
    responses = [np.stack([embed @ kernel[j] for j in range(k)]) for k, kernel in zip(WIDTHS, conv, strict=True)]
    model = ToxicityModel(hashes, responses, biases, weights, float(offset[0]), np.zeros(len(LANGUAGES)))
    held = [i for i in range(len(rows)) if i % 5 == 4]
    if len(fit) and held:
        found = [model.log_odds(texts[i]) for i in held]
        odds, languages = np.array([o for o, _ in found]), np.array([x for _, x in found])
        overall = _best_threshold(odds, toxic[held] > 0, 0.0)
        for language in range(len(LANGUAGES)):
            own = languages == language
            enough = toxic[held][own].sum() >= 5
            model.thresholds[language] = _best_threshold(odds[own], toxic[held][own] > 0, overall) if enough else overall
    return model


def _vocabulary(texts: list[str | None], min_share: tuple[float, float]) -> np.ndarray:
    """Hashes of words in at least the first share of texts, and of first letters that rarer words have in the second."""
    min_docs = [max(3, round(share * len(texts))) for share in min_share]
    words = [set(WORD.findall((t or "").lower())) for t in texts]
    known = Counter(w for found in words for w in found)
    stems = Counter(s for found in words for s in {w[:STEM] for w in found if known[w] < min_docs[0]})
    own = {_hashes(w)[0] for w, n in known.items() if n >= min_docs[0]}
    return np.array(sorted(own | {_hashes(s)[1] for s, n in stems.items() if n >= min_docs[1]}), np.int64)


def _best_threshold(odds: np.ndarray, positive: np.ndarray, otherwise: float) -> float:
    """The middle of the widest gap among the cuts with the fewest errors."""
    if not positive.any() or positive.all():
        return otherwise
    order = np.argsort(odds)
    odds, positive = odds[order], positive[order]
    errors = np.concatenate([[0], np.cumsum(positive)]) + np.concatenate([np.cumsum((~positive)[::-1])[::-1], [0]])
    edges = np.concatenate([[odds[0] - 1], odds, [odds[-1] + 1]])
    best = np.flatnonzero(errors == errors.min())
    widest = best[np.argmax(edges[best + 1] - edges[best])]
    return float((edges[widest] + edges[widest + 1]) / 2)


def learn_toxicity(docs: DataFrame, labels: DataFrame, *, max_rows: int = TRAINING_ROWS, **options) -> ToxicityModel:
    """Train on about ``max_rows`` rows of ``labels`` (doc_id, toxic) with their texts in ``docs``; null labels are left out."""
    chosen = share_of(labels.filter("toxic IS NOT NULL").select("doc_id", "toxic"), "doc_id", max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas()
    rows = rows.sort_values(["doc_id", "toxic"], kind="stable")
    return train_toxicity(rows["text"].tolist(), rows["toxic"].to_numpy(), **options)


def score_toxicity(spark: SparkSession, docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5 up) for every whole text; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)  # bounded by the training rows
    scored = with_computed(
        docs.select("doc_id", "text"), "score", T.DoubleType(), ["text"], lambda texts: pa.array([shared.value.score(t) for t in texts], pa.float64())
    )
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
