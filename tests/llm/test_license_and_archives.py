"""Licence scans against a brute-force version, and archives read in other splits the second time."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import time

from storepulse.llm.license_scan import NOTICES, PHRASES, NoticeIndex, scan
from storepulse.llm.warc import read_archives, write_archives

INDEX = NoticeIndex(NOTICES, {}, 0.8)
#: The usual header of source files, with its own line breaks.
APACHE_HEADER = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
"""


def test_phrases_equal_brute_force():
    pick = random.Random(2)
    parts = [*PHRASES, "GNU", "general", "MIT", "license", "cc", "by", "é", "x", "-", "\n", "apache"]
    for _ in range(500):
        text = "".join(pick.choice(parts) + pick.choice([" ", "  ", "-", "", "\n"]) for _ in range(pick.randrange(12)))
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", "".join(c.lower() if c.isascii() else c for c in text))
        found = {i: label for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()}
        got = scan(text, INDEX)
        assert (got["n_words"], got["n_base"], got["base_labels"]) == (len(words), len(found), ",".join(sorted(set(found.values()))))
        assert (got["first_word"], got["last_word"]) == (min(found, default=None), max(found, default=None))


def test_header_with_a_break_after_a_semicolon_is_one_notice():
    found = scan(f"é\n\n{APACHE_HEADER}", INDEX)
    assert [(b["label"], b["start"]) for b in found["blocks"]] == [("apache", 3)]


def test_many_phrases_in_one_text_take_linear_time():
    start = time.process_time()
    found = scan("the mit license. " * 100_000, INDEX)
    assert (found["n_base"], found["last_word"]) == (100_000, 299_998)
    assert time.process_time() - start < 30


def test_archives_are_read_alike_in_any_splits(spark, tmp_path):
    """Made-up pages, most of them with the mark that begins a record inside."""
    htmls = [f"{i} WARC/1.1\r\nContent-Length: 3\r\n\r\n{'x' * (i % 90)}WARC/1.1\r\n same" if i % 4 else f"page {i}" for i in range(300)]
    pages = spark.createDataFrame(list(enumerate(htmls)), "page_id long, html string").selectExpr("page_id", "'u' url", "html")
    write_archives(pages.coalesce(1), str(tmp_path / "archive"))
    settings = {"spark.sql.files.maxPartitionBytes": "7000", "spark.sql.files.openCostInBytes": "0"}
    found = read_archives(spark, str(tmp_path / "archive"))  # has read the heads; payloads are read below
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        digests = {r["record_id"]: r["payload_digest"] for r in found.collect()}
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert digests == {f"urn:page:{i}": base64.b32encode(hashlib.sha1(h.encode()).digest()).decode() for i, h in enumerate(htmls)}
    empty = spark.createDataFrame([], pages.schema)
    write_archives(empty, str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0
