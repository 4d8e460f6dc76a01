"""Groups of nearly equal documents: MinHash bands, odd sketches and exact set similarity.

Documents with equal shingle sets form one class and are represented by the
smallest id. MinHash samples of each class are used twice. Cut into bands, they
bring similar classes into a common bucket. Folded into an odd sketch (a bitmap
in which every sample flips one bit), they tell by the number of differing bits
which pairs can be similar at all. What remains is confirmed on the full sets.

No bucket's pairs are listed in full. Each bucket's members are first compared
with one hub, the member found in the largest buckets, which joins most copies
of a text at once. Where members are still apart, a second hub follows: the one
with the fewest shingles of its own. Only what neither hub joins is compared with
the rest of its bucket.
"""

from __future__ import annotations

import math

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.llm.columns import Remembered, with_computed
from storepulse.llm.components import connected_components
from storepulse.llm.scratch import stored

#: A pair with similarity 0.8 shares no band with a probability of 5e-8.
BANDS, ROWS_PER_BAND = 32, 4
#: The bands use the first half of the samples, the sketch all of them.
SAMPLES = 2 * BANDS * ROWS_PER_BAND
SKETCH_BITS = 1024
REMEMBERED_WORDS = 100_000
#: Standard errors of the sketch's estimate by which a pair may fall short and still be checked.
MARGIN = 4
#: Size of the bitmap that tells which documents may be needed; its broadcast table has at most a 64th as many rows.
FILTER_BITS = 2**26

_MIX = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 2**63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
_ADDENDS = _random.integers(0, 2**63, SAMPLES, np.uint64)

SIGNATURE = T.StructType(
    [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("digest", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
        T.StructField("sketch", T.ArrayType(T.LongType())),
    ]
)


_word_hashes = Remembered(xxhash.xxh3_64_intdigest, REMEMBERED_WORDS)


def _scrambled(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the different runs of ``size`` words.

    Only A to Z are lower-cased, and only ASCII white space ends a word. A text
    of fewer words has one shingle, all its words; a text without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = _scrambled(runs + hashed[i : i + len(runs)])
    return np.unique(runs)


def signature(text: str | None, size: int) -> tuple:
    """The values of ``SIGNATURE``: a text without words has no bands, so nothing is linked to it."""
    values = shingles(text, size)
    if not len(values):
        return 0, b"", [], []
    least = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(values), 4096):
        np.minimum(least, (values[start : start + 4096, None] * _FACTORS + _ADDENDS).min(axis=0), out=least)
    numbered = _scrambled(least + np.arange(SAMPLES, dtype=np.uint64) * _MIX)
    bands = numbered[: BANDS * ROWS_PER_BAND].reshape(BANDS, ROWS_PER_BAND)
    keys = bands[:, 0]
    for row in range(1, ROWS_PER_BAND):
        keys = _scrambled(keys + bands[:, row])
    flips = np.bincount((numbered % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) % 2
    sketch = np.packbits(flips.astype(np.uint8)).view(np.int64)
    return len(values), xxhash.xxh3_128_digest(values.tobytes()), keys.view(np.int64).tolist(), sketch.tolist()


def differing_bits(similarity: float) -> int:
    """Most bits in which the sketches of two sets of at least this similarity differ, but for chance in the far tail."""
    low = max(0.0, similarity - MARGIN * math.sqrt(similarity * (1 - similarity) / SAMPLES))
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - low) / SKETCH_BITS)))


def _difference(a: str, b: str) -> Column:
    bits = [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH_BITS // 64)]
    return sum(bits[1:], bits[0])


def _likely_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` with an id in ``ids`` and some others, found without moving any text."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    word, bit = F.shiftright(place, 6).alias("word"), place.bitwiseAND(F.lit(63)).cast("int").alias("bit")
    marks = ids.select(word, bit).groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("marks"))
    return docs.select("*", word, bit).join(F.broadcast(marks), "word").filter(F.getbit("marks", F.col("bit")) == 1).select(docs.columns)


def _sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """doc_id and full shingle set of the documents in ``ids``."""
    hashes = lambda texts: [shingles(t, size).view(np.int64) for t in texts]
    # Not a semi-join: Spark would run that before the bitmap's join, on all texts.
    wanted = _likely_among(docs, ids).join(ids.select("doc_id").distinct(), "doc_id")
    return stored(with_computed(wanted, "shingles", T.ArrayType(T.LongType()), ["text"], hashes).select("doc_id", "shingles"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets are similar enough."""
    left, right = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(left, "a").join(right, "b").filter(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)).select("a", "b")


def near_duplicates(docs: DataFrame, *, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document in ``docs`` (doc_id, text).

    Documents are linked if their sets of word shingles have a Jaccard similarity
    of at least ``percent`` per cent; component_id is the smallest doc_id that
    links reach. Null, empty and blank texts are linked with nothing. Rows that
    share a doc_id count as one document.
    """
    docs = docs.select("doc_id", "text")
    signed = with_computed(docs, "signature", SIGNATURE, ["text"], lambda texts: [dict(zip(SIGNATURE.names, signature(t, shingle_words), strict=True)) for t in texts])
    signed = stored(signed.select("doc_id", "signature.*"))
    classes = stored(signed.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("class")))
    heads = stored(signed.join(classes.select(F.col("class").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "bands", "sketch"))

    placed = heads.select("doc_id", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    placed = stored(placed.join(shared, "bucket"))
    weight = placed.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    hubs = placed.join(weight, "doc_id").groupBy("bucket").agg(F.max(F.struct("weight", "doc_id"))["doc_id"].alias("hub"))
    tag = lambda bucket: bucket.bitwiseAND(F.lit(2**31 - 1)).cast("int")
    sketches = heads.select("doc_id", "sketch", F.col("n_shingles").alias("n"), F.transform("bands", tag).alias("tags"))

    close = _difference("sketch_a", "sketch_b") <= differing_bits(percent / 100)

    # Of several hubs, the one with the most similar sketch is tried first.
    with_hub = placed.join(hubs, "bucket").filter("doc_id <> hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
    for side in "ab":
        with_hub = with_hub.join(sketches.select(F.col("doc_id").alias(side), F.col("sketch").alias(f"sketch_{side}"), F.col("n").alias(f"n_{side}")), side)
    sizes = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    nearest = with_hub.filter(sizes & close).groupBy("a").agg(F.min(F.struct(_difference("sketch_a", "sketch_b"), "b"))["b"].alias("b"))
    likely = stored(nearest.select("a", "b"))
    sets = _sets(docs, likely.select(F.explode(F.array("a", "b")).alias("doc_id")), shingle_words)
    links = stored(_confirmed(likely, sets, percent))
    groups = connected_components(links)

    known = None
    for with_all in (False, True):
        # Buckets whose members are not all joined yet.
        label = F.coalesce("component", "doc_id").alias("component")
        labelled = placed.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("bucket", "doc_id", label)
        sizes_of_parts = labelled.groupBy("bucket", "component").agg(F.count("*").alias("n"))
        split = sizes_of_parts.groupBy("bucket").agg(F.count("*").alias("parts"), F.max(F.struct("n", "component"))["component"].alias("main"))
        rest = stored(labelled.join(split.filter("parts > 1").select("bucket", "main"), "bucket"))
        if known is None:
            # A shingle that only one of them has cannot be shared, which bounds every similarity before any pair is formed.
            sets = _sets(docs, rest, shingle_words)
            own = sets.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
            own = own.filter("n = 1").groupBy("doc_id").agg(F.count("*").alias("own"))
            known = sketches.join(rest.select("doc_id").distinct(), "doc_id").join(own, "doc_id", "left").fillna(0, ["own"])
            known = stored(known.filter(100 * (F.col("n") - F.col("own")) >= percent * F.col("n")))
        able = rest.join(known, "doc_id")
        if with_all:
            first = able.filter("component <> main")
            # Of all buckets that a pair shares, only the first forms it, and from one side.
            once = F.element_at(F.array_intersect("tags_a", "tags_b"), 1) == tag(F.col("bucket"))
            once = once & ((F.col("component_b") == F.col("main_b")) | (F.col("doc_id_a") < F.col("doc_id_b")))
        else:
            central = able.groupBy("bucket").agg(F.min(F.struct(F.col("own") / F.col("n"), "doc_id"))["doc_id"].alias("central"))
            first, once = able.join(central, "bucket").filter("doc_id = central"), F.lit(True)
        columns = ("doc_id", "component", "main", "sketch", "n", "own", "tags")
        first, second = (side.select("bucket", *(F.col(c).alias(f"{c}_{x}") for c in columns)) for side, x in ((first, "a"), (able, "b")))
        most = F.least(F.col("n_a") - F.col("own_a"), F.col("n_b") - F.col("own_b"))
        possible = 100 * most >= percent * (F.col("n_a") + F.col("n_b") - most)
        pairs = first.join(second, "bucket").filter((F.col("component_a") != F.col("component_b")) & possible & close & once)
        pairs = stored(pairs.select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).distinct())
        more = stored(_confirmed(pairs, sets, percent))
        if not more.isEmpty():
            links = links.union(more)
            groups = connected_components(links)

    found = classes.join(groups.withColumnRenamed("id", "class"), "class", "left").select("digest", F.coalesce("component", "class").alias("component"))
    return signed.select("doc_id", "n_shingles", "digest").join(found, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with all columns, without documents that are near duplicates of one with a smaller doc_id."""
    extra = near_duplicates(docs, **options).filter("doc_id <> component_id").select("doc_id")
    return docs.join(stored(extra), "doc_id", "left_anti").select(docs.columns)
