"""Search, facets, shares and ranking against the SQL that states their results and small cases."""

from __future__ import annotations

import pytest
from comparison import assert_same

from storepulse.functions.money import share
from storepulse.operators import search as se
from storepulse.plans import search as q

CASES = [
    ("keyword_match", q.keyword_match, q.KEYWORD_MATCH_SQL),
    ("match_total", q.match_total, q.MATCH_TOTAL_SQL),
    ("gender_facet", q.gender_facet, q.GENDER_FACET_SQL),
    ("age_facet", q.age_facet, q.AGE_FACET_SQL),
    ("age_shares", q.age_shares, q.AGE_SHARES_SQL),
    ("gender_shares", q.gender_shares, q.GENDER_SHARES_SQL),
    ("rank_hits", q.rank_hits, q.RANK_HITS_SQL),
    ("page_hits", q.page_hits, q.PAGE_HITS_SQL),
    ("search_facets_by_keyword", q.search_facets_by_keyword, q.SEARCH_FACETS_BY_KEYWORD_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, fn, sql):
    assert_same(fn(spark, odd), odd, sql, allow_empty=True)


DOC_SCHEMA = "order_detail_id string, sku_name string, user_gender string, user_age int, dt date"


def _docs(spark, names):
    import datetime as dt
    return spark.createDataFrame(
        [(str(i), n, None, 0, dt.date(2024, 3, 10)) for i, n in enumerate(names)], DOC_SCHEMA)


def test_any_shared_token_is_a_hit(spark):
    docs = _docs(spark, ["red bolt", "blue widget", "bored ring", None])
    hits = {r["sku_name"] for r in se.keyword_hits(docs, "Red widget").collect()}
    assert hits == {"red bolt", "blue widget"}


def test_han_characters_are_single_tokens(spark):
    docs = _docs(spark, ["手表", "钢笔"])
    assert [r["sku_name"] for r in se.keyword_hits(docs, "手机").collect()] == ["手表"]


def test_keyword_without_tokens_has_no_hits(spark):
    docs = _docs(spark, ["red bolt"])
    assert se.keyword_hits(docs, " -- ").count() == 0
    assert se.rank_hits(docs, " -- ").count() == 0


def test_pages_are_disjoint_and_cover_all_hits(spark):
    docs = _docs(spark, [f"red item {i}" for i in range(12)])
    pages = [se.page_hits(docs, "red", p, 5).collect() for p in (1, 2, 3, 4)]
    assert [len(p) for p in pages] == [5, 5, 2, 0]
    ids = [r["order_detail_id"] for p in pages for r in p]
    assert len(set(ids)) == 12
    assert [r["rank"] for p in pages for r in p] == list(range(1, 13))
    with pytest.raises(ValueError):
        se.page_hits(docs, "red", 0, 5)


def test_shares_round_half_even_and_null_on_empty(spark):
    df = spark.createDataFrame([(1, 32), (31, 32), (0, 0), (1, 8)], "p long, n long")
    got = [r[0] for r in df.select(share("p", "n")).collect()]
    assert got == [3.12, 96.88, None, 12.5]


def test_age_and_gender_shares_of_five_hits(spark):
    import datetime as dt
    rows = [("1", "x", "F", 19), ("2", "x", "M", 20), ("3", "x", "M", 29), ("4", "x", "X", 30), ("5", "x", None, 0)]
    hits = spark.createDataFrame([(*r, dt.date(2024, 3, 10)) for r in rows], DOC_SCHEMA)
    ages = {r["band"]: r["value"] for r in se.age_shares(se.age_facet(hits)).collect()}
    assert ages == {"under_20": 40.0, "20_to_29": 40.0, "30_plus": 20.0}
    genders = {r["gender"]: r["value"] for r in se.gender_shares(se.gender_facet(hits)).collect()}
    assert genders == {"male": 75.0, "female": 25.0}


def test_sale_search_sections(spark, sf001):
    out = q.sale_search(spark, sf001).collect()
    sections = {}
    for r in out:
        sections.setdefault(r["section"], []).append(r)
    assert len(sections["age"]) == 3 and len(sections["gender"]) == 2
    total = sections["total"][0]["value"]
    assert total == q.match_total(spark, sf001).first()["total"]
    assert len(sections.get("hit", [])) == min(10, int(total))


def test_long_keyword_lists_start_no_job_per_keyword(spark):
    import datetime as dt
    docs = spark.createDataFrame([("1", "red bolt", "F", 19, dt.date(2024, 3, 10)),
                                  ("2", "blue widget", "M", 30, dt.date(2024, 3, 10))], DOC_SCHEMA)
    keywords = ["red", "widget", "x"] + [f"word{i}" for i in range(1000)]
    group = spark.sparkContext
    group.setJobGroup("building facets", "")
    found = se.search_facets_by_keyword(docs, keywords)
    assert not group.statusTracker().getJobIdsForGroup("building facets")
    totals = {r["keyword"]: r["total"] for r in found.collect()}
    assert len(totals) == 1003 and {k: totals[k] for k in keywords[:4]} == {"red": 1, "widget": 1, "x": 0, "word0": 0}


def test_names_without_tokens_score_nothing(spark):
    import datetime as dt
    docs = spark.createDataFrame([("1", "!!", "F", 19, dt.date(2024, 3, 10))], DOC_SCHEMA)
    assert se.rank_hits(docs, "red").collect() == []
