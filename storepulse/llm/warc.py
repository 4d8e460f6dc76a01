"""WARC archives of web pages: written with revisit records for repeated pages, and read in parallel.

Archives are read in splits that start anywhere. Every place that looks like the
start of a record is a candidate and names its successor by the length that it
declares. Only candidates on the chain from the start of the file are records:
the others lie inside payloads.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.columns import workers_import_library
from storepulse.llm.scratch import stored

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORDS_PER_FILE = 50_000
ID_PREFIX = "urn:page:"


def base32_of(digits: Column) -> Column:
    """Upper-case base32 of 40 hexadecimal digits: 32 symbols of five bits each."""

    def symbol(i: Column) -> Column:
        two_digits = F.conv(F.substring(digits, F.floor(i * 5 / 4).cast("int") + 1, F.lit(2)), 16, 10).cast("int")
        five_bits = F.floor(two_digits / F.element_at(F.array(*map(F.lit, (8, 4, 2, 1))), i % 4 + 1)).cast("int") % 32
        return F.substring(F.lit(BASE32), five_bits + 1, F.lit(1))

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(31)), symbol), "")


def write_archives(pages: DataFrame, path: str, *, written_at: str = "2024-01-01T00:00:00Z", min_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) into a new folder of WARC files.

    Among pages with equal html of at least ``min_bytes`` bytes, the smallest
    page_id becomes a response and the others revisits of it, which have no
    payload of their own. Null html counts as empty.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digits", F.sha1("html"))
    long_enough = F.octet_length("html") >= min_bytes
    repeated = rows.filter(long_enough).groupBy("digits").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    # Stored, so that its size is known: a short list of repeated pages is broadcast, and the pages then stay where they are.
    rows = rows.join(stored(repeated.select("digits", "first")), "digits", "left")
    revisit = F.coalesce(long_enough & (F.col("first") != F.col("page_id")), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html"), F.lit(END))
    body = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    url = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    record = F.concat(
        F.lit(f"{MAGIC}WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit(f"\r\nWARC-Record-ID: <{ID_PREFIX}"), F.col("page_id"),
        F.lit(">\r\nWARC-Target-URI: "), url,
        F.lit(f"\r\nWARC-Date: {written_at}\r\nWARC-Payload-Digest: sha1:"), base32_of(F.col("digits")),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Refers-To: <{ID_PREFIX}"), F.col("first"), F.lit(
            ">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("record_body"), F.lit(END),
        F.col("record_body"),
    )
    written = rows.withColumn("record_body", body).select(record.alias("value"))
    written.write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _field(head: Column, name: str, value: str) -> Column:
    found = F.regexp_extract(head, rf"(?im)^{name}:[ \t]*{value}", 1)
    return F.when(found != "", found)


def _parsed(text: Column) -> dict[str, Column]:
    """Fields of a record, given what follows its first line."""
    head = F.substring_index(text, END, 1)
    block = F.substring(text.cast("binary"), F.octet_length(head) + len(END) + 1, F.coalesce(_field(head, "Content-Length", r"(\d+)").cast("int"), F.lit(0)))
    http = F.substring_index(block.cast("string"), END, 1)
    payload = F.substring(block, F.octet_length(http) + len(END) + 1, F.octet_length(block))
    revisit = F.lower(_field(head, "WARC-Type", r"(\S+)")) == "revisit"
    return {
        "head_bytes": F.octet_length(head) + len(END),
        "declared": _field(head, "Content-Length", r"(\d+)").cast("long"),
        "record_type": F.lower(_field(head, "WARC-Type", r"(\S+)")),
        "record_id": _field(head, "WARC-Record-ID", "<([^>]*)>"),
        "refers_to": _field(head, "WARC-Refers-To", "<([^>]*)>"),
        # A revisit has the payload's length in its HTTP head and the digest in its own.
        "payload_bytes": F.when(revisit, _field(http, "Content-Length", r"(\d+)").cast("long")).otherwise(F.octet_length(payload).cast("long")),
        "stated_digest": _field(head, "WARC-Payload-Digest", "sha1:([A-Z2-7]+)"),
        "digits": F.sha1(payload),
    }


def reachable(successor: np.ndarray) -> np.ndarray:
    """Which nodes lie on the chain from node 0. ``successor`` has each node's next one, or its own length for none.

    Pointers double their reach in every round, so a chain of n needs log2(n) rounds.
    """
    n = len(successor)
    jump, on_chain = np.append(successor, n), np.zeros(n + 1, bool)
    on_chain[0] = n > 0
    for _ in range(max(1, n).bit_length() + 1):
        on_chain[jump[on_chain]] = True
        jump = jump[jump]
    return on_chain[:n]


def _chain(file: pd.DataFrame) -> pd.DataFrame:
    """Keep the candidates of one file that are records, each with the hashes of its segments in order."""
    file = file.sort_values(["block", "at"], kind="stable").reset_index(drop=True)
    # The first segment stands before the first magic: empty in a sound archive. Starts are offsets in the file.
    starts = file["size"].to_numpy().cumsum() + len(MAGIC) * np.arange(len(file))
    nodes = file.iloc[1:]
    if not len(nodes) or starts[0] != 0:
        return file.iloc[:0].assign(pieces=None)
    declared = nodes["declared"].to_numpy(float)
    ends = np.where(np.isnan(declared), -1, starts[:-1] + len(MAGIC) + nodes["head_bytes"].to_numpy() + np.nan_to_num(declared) + len(END))
    successor = np.searchsorted(starts, ends)
    sound = (successor < len(starts)) & (starts[np.minimum(successor, len(starts) - 1)] == ends)
    # The place after the last segment is the end of the file, and a sound last record's successor.
    records = np.flatnonzero(reachable(np.where(sound, successor, len(nodes))) & sound)
    hashes = nodes["hash"].to_numpy()
    return nodes.iloc[records].assign(pieces=[hashes[i : successor[i]] for i in records])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files in a folder: record_id, record_type, refers_to, payload_bytes, payload_digest.

    Digests and lengths are those of the payload as stored; revisits, which store
    none, report the ones of the payload they refer to. Only record heads are
    gathered by file, about 200 bytes each. A file that doesn't start with a
    record has none.
    """
    segments = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.xxhash64("value").alias("hash"), "value",
    )
    parsed = _parsed(F.col("value"))
    heads = segments.select("file", "block", "at", "hash", F.octet_length("value").cast("long").alias("size"), *(c.alias(n) for n, c in parsed.items()))
    schema = ", ".join(f"{n} {k}" for n, k in heads.dtypes) + ", pieces array<long>"
    records = stored(workers_import_library(heads).groupBy("file").applyInPandas(_chain, schema))
    result = ["record_id", "record_type", "refers_to", "payload_bytes", "stated_digest", "digits"]
    # Payloads that contain the magic were cut there: put their pieces together again. The archives are read a second
    # time for that, perhaps in other splits, so pieces are known by their content; equal ones are moved once.
    cut = stored(records.filter("size(pieces) > 1").select("file", F.col("at").alias("record"), F.posexplode("pieces").alias("place", "hash")))
    pieces = segments.select("file", "hash", "value").join(cut.select("file", "hash").distinct(), ["file", "hash"], "left_semi")
    pieces = pieces.groupBy("file", "hash").agg(F.first("value").alias("value"))
    parts = cut.join(pieces, ["file", "hash"]).groupBy("record").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("parts"))
    whole = parts.select(F.array_join("parts.value", MAGIC).alias("value")).select(*(parsed[n].alias(n) for n in result))
    digest = F.when(F.col("record_type") == "revisit", F.col("stated_digest")).otherwise(base32_of(F.col("digits")))
    return records.filter("size(pieces) = 1").select(result).unionByName(whole).select(*result[:4], digest.alias("payload_digest"))
