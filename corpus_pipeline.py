"""From raw documents to encoded training text, in five stages.

Each stage reads what the one before wrote. All but the last return the columns
of ``documents``, so stages can be rearranged or left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.byte_bpe import ByteBpe, decode_ids, encode_texts, read_ranks
from storepulse.llm.columns import free_name
from storepulse.llm.decision_list import keep_good_texts, learn_quality_rules
from storepulse.llm.decontamination import without_leaks
from storepulse.llm.line_templates import without_recurring_lines
from storepulse.llm.near_duplicates import keep_one_of_each
from storepulse.llm.queries import vocabulary_path
from storepulse.llm.scratch import stored


#: Chunks that the encoder remembers; few, because its workers share their machines with what earlier stages left in memory.
REMEMBERED_CHUNKS = 200_000


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the base rule or a rule learned from ``labels`` rejects; null and empty texts have too few words."""
    return keep_good_texts(docs, learn_quality_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take recurring lines out of the texts; ``n_chars`` follows. Null and empty texts stay."""
    shorter = without_recurring_lines(docs)
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else shorter


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; null and empty texts are nobody's duplicates."""
    return keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``; null and empty texts hold none."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text, and whether they decode to it again.

    The new columns are ``n_tokens``, ``ids`` and ``round_trip``, with an underscore
    more where ``docs`` has one of that name. Null and empty texts have no tokens.
    """
    bpe = ByteBpe(read_ranks(vocabulary_path()), remembered=REMEMBERED_CHUNKS)
    n_tokens, ids, round_trip, decoded = (free_name(docs, name) for name in ("n_tokens", "ids", "round_trip", "decoded"))
    rows = decode_ids(spark, encode_texts(spark, docs, bpe, ids_col=ids), bpe, ids_col=ids, bytes_col=decoded)
    same = F.col(decoded) == F.coalesce("text", F.lit("")).cast("binary")
    return rows.select(*docs.columns, F.size(ids).alias(n_tokens), ids, same.alias(round_trip))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontaminate),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, storing each stage's result for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
