"""Each stage of the corpus pipeline on made-up documents: nulls, empty texts, a column with a clashing name, no rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, ids int"
ITEM = "which of these seven rivers flows north past the old capital and its harbour"
NOTICE = "read more articles written by our own editors on the page of this paper"


def prose(seed: int, n: int = 80) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnop", k=6)) for _ in range(n))


#: Texts by id. 1 is edited into 2, 3 holds the benchmark's item, 4 to 8 share a line, 9 repeats itself.
TEXTS = {
    0: prose(0), 1: prose(1), 2: prose(1) + " more", 3: f"{prose(3)} {ITEM} {prose(33)}", **{i: f"{prose(i)}\n{NOTICE}" for i in range(4, 9)},
    9: "same again " * 60, 10: None, 11: "",
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(0, 1, 0), (9, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(i, t, "en", None, len(t or ""), 5) for i, t in TEXTS.items()], DOCS)
    return docs, str(folder)


EXPECTED = {
    "quality rules": {i: TEXTS[i] for i in range(9)},
    "line dedup": TEXTS | {i: prose(i) for i in range(4, 9)},
    "near dedup": {i: t for i, t in TEXTS.items() if i != 2},
    "decontamination": {i: t for i, t in TEXTS.items() if i != 3},
    "byte-level BPE": TEXTS,
}


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stage(spark, tables, name, stage):
    docs, folder = tables
    found = stage(spark, docs, folder)
    assert found.columns[: len(docs.columns)] == docs.columns
    rows = found.collect()
    assert {r["doc_id"]: r["text"] for r in rows} == EXPECTED[name] and len(rows) == len(EXPECTED[name])
    assert all(r["ids"] == 5 for r in rows)
    if name == "byte-level BPE":
        assert all(r["round_trip"] and len(r["ids_"]) == r["n_tokens"] for r in rows)
    assert stage(spark, docs.limit(0), folder).count() == 0
