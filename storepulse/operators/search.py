"""Keyword search over the sale table, with buyer age and gender shares.

A sale line matches a keyword when the tokens of its product name and of the
keyword share at least one token (see ``functions.text.tokens``). Relevance
is BM25 (k1 = 1.2, b = 0.75) with document statistics taken over the lines of
the searched date. Everything runs as column expressions over the sale rows;
the keyword's own tokens are evaluated once on the JVM so the same regular
expression tokenizes both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.money import share
from storepulse.functions.text import TOKEN_PATTERN, keyword_tokens, tokens

K1 = 1.2
B = 0.75
SCORE_DECIMALS = 6


def keyword_token_list(df: DataFrame, keyword: str, pattern: str = TOKEN_PATTERN) -> list[str]:
    """Distinct tokens of a keyword, computed by Spark's own tokenizer.

    Only the keyword is evaluated, never the data: the result is bounded by
    the keyword's length.
    """
    row = df.sparkSession.range(1).select(keyword_tokens(keyword, pattern).alias("t")).first()
    return list(row["t"]) if row is not None else []


def matches(name: Column, keyword: str, pattern: str = TOKEN_PATTERN) -> Column:
    """True when a product name shares a token with the keyword."""
    return F.coalesce(F.arrays_overlap(tokens(name, pattern), keyword_tokens(keyword, pattern)),
                      F.lit(False))


def keyword_hits(sales: DataFrame, keyword: str) -> DataFrame:
    """Sale lines whose product name shares a token with the keyword."""
    return sales.where(matches(F.col("sku_name"), keyword))


def match_total(hits: DataFrame) -> DataFrame:
    return hits.agg(F.count("*").alias("total"))


def _ranked(grouped: DataFrame, value: str, size: int) -> DataFrame:
    top = grouped.orderBy(F.desc("hits"), F.asc(value)).limit(size)
    rank = F.row_number().over(Window.orderBy(F.desc("hits"), F.asc(value)))
    return top.select(rank.cast("int").alias("rank"), value, "hits")


def gender_facet(hits: DataFrame, size: int = 10) -> DataFrame:
    """The ``size`` most frequent stored gender values among hits; nulls left out."""
    grouped = (hits.where(F.col("user_gender").isNotNull())
               .groupBy("user_gender").agg(F.count("*").alias("hits")))
    return _ranked(grouped, "user_gender", size)


def age_facet(hits: DataFrame, size: int = 150) -> DataFrame:
    """The ``size`` most frequent buyer ages among hits; unknown buyers are age 0."""
    grouped = (hits.where(F.col("user_age").isNotNull())
               .groupBy("user_age").agg(F.count("*").alias("hits")))
    return _ranked(grouped, "user_age", size)


def _rows(*items: tuple[int, str, Column], label: str) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(p).cast("int").alias("position"),
                                        F.lit(n).alias(label), v.alias("value"))
                               for p, n, v in items]))


def age_shares(ages: DataFrame) -> DataFrame:
    """Percent of hits under 20, 20 to 29 and 30 or more, from the age buckets."""
    sums = ages.agg(F.sum("hits").alias("n"),
                    F.sum(F.when(F.col("user_age") < 20, F.col("hits")).otherwise(0)).alias("u"),
                    F.sum(F.when(F.col("user_age").between(20, 29), F.col("hits")).otherwise(0)).alias("m"))
    n, u, m = F.col("n"), F.col("u"), F.col("m")
    return sums.select(_rows((1, "under_20", share(u, n)), (2, "20_to_29", share(m, n)),
                             (3, "30_plus", share(n - u - m, n)), label="band").alias("r")).select("r.*")


def gender_shares(genders: DataFrame) -> DataFrame:
    """Percent of hits bought by male and female users; only ``F`` is female."""
    sums = genders.agg(F.sum("hits").alias("n"),
                       F.sum(F.when(F.col("user_gender") == "F", F.col("hits")).otherwise(0)).alias("f"))
    n, f = F.col("n"), F.col("f")
    return sums.select(_rows((1, "male", share(n - f, n)), (2, "female", share(f, n)),
                             label="gender").alias("r")).select("r.*")


def bm25_scores(docs: DataFrame, keyword: str, k1: float = K1, b: float = B,
                by: str = "dt") -> DataFrame:
    """Adds the raw BM25 ``score`` to every document; statistics are per ``by`` value.

    The statistics table has one row per ``by`` value (one per date), so it
    is broadcast: its size is bounded by the number of dates, not by rows.
    """
    terms = keyword_token_list(docs, keyword)
    d = docs.withColumn("_tok", tokens("sku_name")).withColumn("_dl", F.size("_tok"))
    if not terms:
        return d.withColumn("score", F.lit(0.0)).drop("_tok", "_dl")
    tfs = [F.size(F.filter("_tok", _equals(t))) for t in terms]
    d = d.select("*", *[tf.alias(f"_tf{i}") for i, tf in enumerate(tfs)])
    stats = d.groupBy(by).agg(
        F.count("*").alias("_n"), F.avg("_dl").alias("_avgdl"),
        *[F.count_if(F.col(f"_tf{i}") > 0).alias(f"_df{i}") for i in range(len(terms))])
    scored = d.join(F.broadcast(stats), by, "inner")
    # Where no name of a date has a token, the mean length is 0 and nothing scores.
    norm = F.lit(1 - b) + F.coalesce(F.try_divide(F.lit(b) * F.col("_dl"), F.col("_avgdl")), F.lit(0.0))
    score = F.lit(0.0)
    for i in range(len(terms)):
        df_t, tf = F.col(f"_df{i}"), F.col(f"_tf{i}")
        idf = F.log(F.lit(1.0) + (F.col("_n") - df_t + 0.5) / (df_t + 0.5))
        score = score + idf * tf * F.lit(k1 + 1) / (tf + F.lit(k1) * norm)
    drop = ["_tok", "_dl", "_n", "_avgdl"] + [f"_tf{i}" for i in range(len(terms))] + \
        [f"_df{i}" for i in range(len(terms))]
    return scored.withColumn("score", score).drop(*drop)


def _equals(term: str):
    # One-argument lambda: a second argument would be bound to the element index.
    return lambda x: x == F.lit(term)


def _hit_order() -> list[Column]:
    return [F.desc("score"), F.asc("order_detail_id")]


def rank_hits(docs: DataFrame, keyword: str, size: int = 10) -> DataFrame:
    """The ``size`` best hits by score, then line id; ranks from 1."""
    return page_hits(docs, keyword, 1, size).select(
        F.col("rank").cast("int").alias("rank"), "order_detail_id", "sku_name", "score")


def page_hits(docs: DataFrame, keyword: str, page: int, size: int) -> DataFrame:
    """Hits ranked ``(page - 1) * size + 1`` to ``page * size``.

    Each task keeps only its best ``page * size`` rows before they meet, so
    the work grows with the page, not with the number of hits.
    """
    return _page(_scored_hits(docs, keyword), page, size)


def _scored_hits(docs: DataFrame, keyword: str) -> DataFrame:
    # A score above 0 means some keyword token occurs: the same rows as keyword_hits.
    return (bm25_scores(docs, keyword).where(F.col("score") > 0)
            .withColumn("score", F.round("score", SCORE_DECIMALS)))


def _page(hits: DataFrame, page: int, size: int) -> DataFrame:
    if page < 1 or size < 1:
        raise ValueError("page and size must be at least 1")
    skip = (page - 1) * size
    top = hits.orderBy(*_hit_order()).offset(skip).limit(size)
    rank = F.row_number().over(Window.orderBy(*_hit_order())) + F.lit(skip)
    return top.select(rank.cast("long").alias("rank"), "order_detail_id", "sku_name", "score")


def buyer_counts(hits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Hits counted per (``by``..., user_age, user_gender): a small table.

    Totals, age shares and gender shares are all sums over this one table,
    so the hits are computed and shuffled once for all of them.
    """
    return hits.groupBy(*by, "user_age", "user_gender").agg(F.count("*").alias("hits"))


def sale_search(docs: DataFrame, keyword: str, page: int = 1, size: int = 10) -> DataFrame:
    """The search endpoint's answer as rows: total, both share sets, one page.

    ``section`` is ``total``, ``age``, ``gender`` or ``hit``; each section
    fills the columns that apply to it.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size must be at least 1")
    counts = buyer_counts(keyword_hits(docs, keyword))
    total = counts.agg(F.coalesce(F.sum("hits"), F.lit(0)).alias("total")).select(
        F.lit("total").alias("section"), F.lit(1).alias("position"), F.lit("total").alias("name"),
        F.col("total").cast("double").alias("value"))
    by_age = (counts.where(F.col("user_age").isNotNull())
              .groupBy("user_age").agg(F.sum("hits").alias("hits")))
    by_gender = (counts.where(F.col("user_gender").isNotNull())
                 .groupBy("user_gender").agg(F.sum("hits").alias("hits")))
    ages = age_shares(_ranked(by_age, "user_age", 150)).select(
        F.lit("age").alias("section"), "position", F.col("band").alias("name"), "value")
    genders = gender_shares(_ranked(by_gender, "user_gender", 10)).select(
        F.lit("gender").alias("section"), "position", F.col("gender").alias("name"), "value")
    page_rows = _page(_scored_hits(docs, keyword), page, size).select(
        F.lit("hit").alias("section"), F.col("rank").cast("int").alias("position"),
        F.col("sku_name").alias("name"), F.col("score").alias("value"), "order_detail_id")
    stats = total.unionByName(ages).unionByName(genders).withColumn(
        "order_detail_id", F.lit(None).cast("string"))
    return stats.unionByName(page_rows)


def search_facets_by_keyword(docs: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Hit totals and age and gender shares for many keywords in one pass.

    Document tokens meet the (keyword, token) table in one join, whose strategy
    is left to the optimizer, so the list may have any length.
    """
    spark = docs.sparkSession
    distinct = list(dict.fromkeys(keywords))
    kw = spark.createDataFrame([(k,) for k in distinct], "keyword string")
    kw_tokens = kw.select("keyword", F.explode(keyword_tokens_col("keyword")).alias("token")).distinct()
    doc_tokens = F.array_distinct(tokens("sku_name"))
    matched = (docs.select("order_detail_id", "user_age", "user_gender", doc_tokens.alias("m"))
               .where(F.size("m") > 0)
               .select("order_detail_id", "user_age", "user_gender", F.explode("m").alias("token")))
    hits = (matched.join(kw_tokens, "token", "inner")
            .select("keyword", "order_detail_id", "user_age", "user_gender").distinct())

    counts = buyer_counts(hits, ["keyword"])
    totals = counts.groupBy("keyword").agg(F.sum("hits").alias("total"))
    by_age = (counts.where(F.col("user_age").isNotNull())
              .groupBy("keyword", "user_age").agg(F.sum("hits").alias("hits")))
    age_rank = F.row_number().over(Window.partitionBy("keyword").orderBy(F.desc("hits"), F.asc("user_age")))
    ages = (by_age.withColumn("r", age_rank).where(F.col("r") <= 150)
            .groupBy("keyword").agg(
                F.sum("hits").alias("an"),
                F.sum(F.when(F.col("user_age") < 20, F.col("hits")).otherwise(0)).alias("au"),
                F.sum(F.when(F.col("user_age").between(20, 29), F.col("hits")).otherwise(0)).alias("am")))
    by_gender = (counts.where(F.col("user_gender").isNotNull())
                 .groupBy("keyword", "user_gender").agg(F.sum("hits").alias("hits")))
    gender_rank = F.row_number().over(
        Window.partitionBy("keyword").orderBy(F.desc("hits"), F.asc("user_gender")))
    genders = (by_gender.withColumn("r", gender_rank).where(F.col("r") <= 10)
               .groupBy("keyword").agg(
                   F.sum("hits").alias("gn"),
                   F.sum(F.when(F.col("user_gender") == "F", F.col("hits")).otherwise(0)).alias("gf")))

    out = kw.join(totals, "keyword", "left").join(ages, "keyword", "left").join(genders, "keyword", "left")
    an, au, am, gn, gf = (F.col(c) for c in ("an", "au", "am", "gn", "gf"))
    return out.select(
        "keyword", F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        share(au, an).alias("under_20"), share(am, an).alias("age_20_to_29"),
        share(an - au - am, an).alias("age_30_plus"),
        share(gn - gf, gn).alias("male"), share(gf, gn).alias("female"))


def keyword_tokens_col(keyword: Column | str, pattern: str = TOKEN_PATTERN) -> Column:
    """Distinct tokens of a keyword column."""
    return F.array_distinct(tokens(keyword, pattern))
