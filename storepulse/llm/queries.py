"""The operators applied to whole tables: each query takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.byte_bpe import ByteBpe, decode_ids, encode_texts, read_ranks
from storepulse.llm.columns import key_remainder
from storepulse.llm.decontamination import find_leaks
from storepulse.llm.decision_list import judge_quality, learn_quality_rules
from storepulse.llm.license_scan import scan_licenses
from storepulse.llm.line_templates import without_recurring_lines
from storepulse.llm.main_text import extract_main_text
from storepulse.llm.merkle import folded, merkle_manifest, row_digest
from storepulse.llm.near_duplicates import near_duplicates
from storepulse.llm.pu_quality import learn_quality, quality_stats, score_quality
from storepulse.llm.scratch import scratch_folder, stored
from storepulse.llm.toxicity import learn_toxicity, score_toxicity
from storepulse.llm.trie_bpe import decode_to_text, encode_by_trie, read_tokenizer
from storepulse.llm.warc import ID_PREFIX, read_archives, write_archives
from storepulse.llm.whitening import whiten

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from training and marked so."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = learn_toxicity(docs, labels.filter(key_remainder("doc_id", 5) != 0))
    scored = score_toxicity(spark, docs, model)
    return scored.select("doc_id", (key_remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of the documents is held out from training and marked so."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    stats = stored(quality_stats(docs))  # each text is read once
    model = learn_quality(stats, labels.filter(key_remainder("doc_id", 3) != 1))
    scored = score_quality(stats, model)
    return scored.select("doc_id", (key_remainder("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = _table(spark, data_dir, "documents")
    return judge_quality(docs, learn_quality_rules(docs, _table(spark, data_dir, "labels")))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's BPE tokens, and the digest of what they decode to."""
    bpe = ByteBpe(read_ranks(vocabulary_path(tokenizer_dir)))
    encoded = encode_texts(spark, _table(spark, data_dir, "documents").select("doc_id", "text"), bpe)
    digests = encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        "ids",
    )
    return decode_ids(spark, digests, bpe).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(_table(spark, data_dir, "documents")).drop("blocks")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every web page, read the archives back and list their records."""
    path = scratch_folder(spark)
    write_archives(_table(spark, data_dir, "pages"), path)
    page = lambda column: F.substring(column, len(ID_PREFIX) + 1, 20).cast("long")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates (four-word shingles, similarity 0.8) of every document."""
    found = near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents, with the window that holds each."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def documents_without_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents, and how many those were."""
    return without_recurring_lines(_table(spark, data_dir, "documents").select("doc_id", "text"), count_col="n_dropped_lines")


def tokenizer_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of the token ids that a tokenizer file gives every document, and the digest of the text they decode to."""
    bpe = read_tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER))
    encoded = encode_by_trie(_table(spark, data_dir, "documents").select("doc_id", "text"), bpe)
    digests = encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        "ids",
    )
    return decode_to_text(digests, bpe).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Merkle manifest of the documents, and whether each still folds to its root.

    As a trial, texts of a third of the documents lose their capital letters before
    they are checked, so exactly those that had some must fail.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    seen = F.when(key_remainder("doc_id", 3) == 0, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    manifest = merkle_manifest(_table(spark, data_dir, "documents"), columns, more={"seen_leaf": row_digest([*columns[:-1], seen])})
    siblings = F.array_join(F.transform("steps", lambda step: F.concat(step["before"], step["after"])), "")
    found = manifest.withColumn("folded_root", folded("seen_leaf", "steps"))
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 4) -> DataFrame:
    """The first whitened coordinates of every embedding, a row for each, with what their components explain."""
    rows, model = whiten(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), components=components)
    n, explained, error = (model.n, model.explained.tolist(), model.error) if model else (0, [], 0.0)
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    each = rows.select("vec_id", F.col("whitened.deviation").cast("long").alias("deviation"), F.posexplode("whitened.values").alias("i", "whitened"))
    return each.select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("i")).alias("explained"), F.lit(error).alias("identity_error"),
    )
