"""Benchmark passages inside training documents.

Windows as long as a benchmark item are laid over every document wherever a
shingle of five words lines up with the item's. Each window gets a 64-bit SimHash
of its words. Items and windows of equal length meet if any of 16 blocks of four
bits agree, which finds every pair that differs in at most 15 bits. Such pairs
are then compared exactly, by their shingles weighted with their counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.scratch import stored

SHINGLE = 5
RADIUS = 15
BLOCKS = RADIUS + 1
BITS = 64


#: Scripts written without spaces between words.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits, and single letters of scripts without spaces.

    An empty word stands before or after signs at the text's ends.
    """
    spaced = F.regexp_replace(F.lower(text), UNSPACED, " $1 ")
    return F.split(spaced, r"[^\p{L}\p{N}]+")


def _shingles(words: Column, step: int = 1) -> Column:
    """Hashes of the runs of five words that start at every ``step``-th word, in order; empty for shorter texts."""
    starts = F.sequence(F.lit(1), F.size(words) - SHINGLE + 1, F.lit(step))
    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.element_at(words, i + k) for k in range(SHINGLE))))
    return F.when(F.size(words) >= SHINGLE, hashes).otherwise(F.array().cast("array<bigint>"))


def longest_safe_step(shingles: int, percent: int) -> int:
    """The shortest unbroken run of shingles that a similar window must share with an item of so many shingles.

    At most m of n shingles may be missing for (n - m) / (n + m) to reach the
    similarity, and m gaps leave a run of at least (n - m) / (m + 1).
    """
    missing = shingles * (100 - percent) // (100 + percent)
    return max(1, -((missing - shingles) // (missing + 1)))


def _fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash by key of ``texts`` (keys, words): each bit is the majority among the words' hashes."""
    hashed = texts.select(*keys, F.explode("words").alias("word")).select(*keys, F.xxhash64("word").alias("h"))
    set_bits = [F.sum(F.shiftright("h", b).bitwiseAND(F.lit(1))).alias(f"bit{b}") for b in range(BITS)]
    counted = hashed.groupBy(*keys).agg(F.count("*").alias("n"), *set_bits)
    result = F.lit(0).cast("long")
    for b in range(BITS):
        result = result.bitwiseOR(F.when(2 * F.col(f"bit{b}") > F.col("n"), F.shiftleft(F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long")))
    return counted.select(*keys, result.alias("simhash"))


def _blocks(simhash: Column) -> Column:
    """The fingerprint's blocks, each with its number."""
    width = BITS // BLOCKS
    return F.array(*(F.shiftrightunsigned(simhash, width * k).bitwiseAND(F.lit(2**width - 1)) + k * 2**width for k in range(BLOCKS)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, percent: int = 80) -> DataFrame:
    """Documents of ``docs`` (doc_id, text) that hold an item of ``benchmark`` (item_id, text).

    Returns one row per document and item: doc_id, item_id, start_word and
    n_words of the best window, and its similarity (shared shingles over all
    shingles, counted with repeats), at least ``percent`` per cent. Null texts
    and items of fewer than five words match nothing; in scripts without spaces
    between words, each letter counts as a word.
    """
    items = benchmark.select("item_id", F.array_remove(_words(F.col("text")), "").alias("words")).filter(F.size("words") >= SHINGLE)
    items = stored(items.dropDuplicates(["item_id"]).select("item_id", "words", F.size("words").alias("length"), _shingles(F.col("words")).alias("shingles")))
    aligned = items.select("length", F.posexplode("shingles").alias("item_place", "shingle")).distinct()
    # The shortest item decides how many words of a document may be passed over without missing a similar window.
    shortest = items.agg(F.min(F.size("shingles"))).first()[0]
    step = longest_safe_step(shortest or 1, percent)
    texts = docs.select("doc_id", _words(F.col("text")).alias("words"))
    # The outer form, since Spark would add a filter to the other that computes all shingles once more.
    spots = texts.select("doc_id", F.size("words").alias("doc_words"), F.posexplode_outer(_shingles(F.col("words"), step)).alias("place", "shingle"))
    # Where a shingle is an item's fifth, the window starts four words earlier, but inside the document.
    start = F.greatest(F.lit(0), F.least(F.col("place") * step - F.col("item_place"), F.col("doc_words") - F.col("length")))
    windows = stored(spots.join(aligned, "shingle").select("doc_id", "length", start.alias("start")).distinct())

    texts = docs.select("doc_id", "text").join(windows.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", _words(F.col("text")).alias("words"))
    cut = texts.join(windows, "doc_id").select("doc_id", "length", "start", F.slice("words", F.col("start") + 1, F.col("length")).alias("words"))
    cut = stored(cut)
    window_prints = _fingerprints(cut, ["doc_id", "length", "start"]).withColumn("block", F.explode(_blocks(F.col("simhash"))))
    item_prints = _fingerprints(items, ["item_id", "length"]).withColumnRenamed("simhash", "item_simhash")
    item_prints = item_prints.withColumn("block", F.explode(_blocks(F.col("item_simhash"))))
    near = F.bit_count(F.col("simhash").bitwiseXOR(F.col("item_simhash"))) <= RADIUS
    pairs = window_prints.join(item_prints, ["length", "block"]).filter(near).select("doc_id", "length", "start", "item_id").distinct()

    compared = pairs.join(cut, ["doc_id", "length", "start"]).join(items.select("item_id", "shingles"), "item_id")
    compared = compared.withColumn("own", _shingles(F.col("words")))
    # Of each different shingle, the smaller of its two counts is shared.
    count = lambda array, x: F.size(F.filter(array, lambda y: y == x))
    shared = F.aggregate(F.array_intersect("own", "shingles"), F.lit(0), lambda total, x: total + F.least(count("own", x), count("shingles", x)))
    compared = compared.withColumn("shared", shared).withColumn("all", F.size("own") + F.size("shingles") - F.col("shared"))
    best = compared.filter(100 * F.col("shared") >= percent * F.col("all")).withColumn("similarity", F.col("shared") / F.col("all"))
    best = best.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", -F.col("start"), "length")).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.col2")).alias("start_word"), F.col("best.length").alias("n_words"), F.col("best.similarity").alias("similarity"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` with all columns, without the documents that hold a benchmark item."""
    leaked = stored(find_leaks(docs, benchmark, **options).select("doc_id").distinct())
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)
