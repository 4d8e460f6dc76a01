"""The Merkle manifest, compared with a plain recursive version on small made-up tables."""

from __future__ import annotations

import hashlib
import random

import pytest

from storepulse.llm.merkle import folded, merkle_manifest

COLUMNS = ["doc_id", "lang", "text"]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels_of(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels: list[list[str]], at: int) -> str:
    found = ""
    for level in levels[:-1]:
        first = at - at % 8
        found += "".join(level[first:at] + level[at + 1 : first + 8])
        at //= 8
    return found


def brute_force(rows: list[tuple]) -> dict:
    """leaf, subroot, root and joined siblings by doc_id."""
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[0], leaf(*r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels_of([leaf(*r) for r in groups[g]]) for g in names}
    top = levels_of([trees[g][-1][0] for g in names])
    return {
        r[0]: (leaf(*r), trees[g][-1][0], top[-1][0], siblings(trees[g], i) + siblings(top, n))
        for n, g in enumerate(names)
        for i, r in enumerate(groups[g])
    }


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 700, None: 9, "é": 1, "": 8, "z": 64, "a": 65}, {f"g{i}": 1 + i % 3 for i in range(70)}])
def test_manifest_equals_brute_force(spark, sizes):
    texts = random.Random(1)
    rows = [(lang, texts.choice([None, "", "Some text", "Größe 中"])) for lang, n in sizes.items() for _ in range(n)]
    texts.shuffle(rows)
    rows = [(i * 3 - 50, *row) for i, row in enumerate(rows)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = merkle_manifest(table, COLUMNS).withColumn("again", folded("leaf", "steps")).collect()
    expected = brute_force(rows)
    assert len(found) == len(rows)
    for r in found:
        assert (r["leaf"], r["subroot"], r["root"], "".join(s["before"] + s["after"] for s in r["steps"])) == expected[r["doc_id"]]
        assert r["again"] == r["root"]


def test_repeated_rows_and_clashing_names(spark):
    rows = spark.createDataFrame([(1, None, "x", 5)] * 3 + [(None, "en", None, 5)], "doc_id long, lang string, text string, place int")
    found = merkle_manifest(rows, [*COLUMNS, "place"], more={"tree": rows["place"]})
    checked = found.withColumn("again", folded("leaf", "steps")).collect()
    assert len(checked) == 4 and all(r["again"] == r["root"] and r["tree"] == 5 for r in checked)
    assert merkle_manifest(rows.limit(0), COLUMNS).count() == 0
