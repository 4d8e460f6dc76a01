"""Ready-made search queries over the sale table of one date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import sales as sal
from storepulse.operators import search as se
from storepulse.plans.common import DEFAULT_DAY, DEFAULT_KEYWORD, DEFAULT_KEYWORDS
from storepulse.plans.sales import SALE_BACKFILL_SQL, SALE_TABLE_SQL
from storepulse.session import checkpoint_root
from storepulse.sources.tables import order_detail, order_info, user_info


def sales_of_day(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The live sale table's rows of one date."""
    return sal.sale_details_on(order_info(spark, data_dir), order_detail(spark, data_dir),
                               user_info(spark, data_dir), day)


def keyword_match(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY,
                  keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Sale lines of the date sharing a token with the keyword."""
    return (se.keyword_hits(sales_of_day(spark, data_dir, day), keyword)
            .select("order_detail_id", "sku_name", "user_gender", "user_age"))


def match_total(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY,
                keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """How many sale lines of the date match the keyword."""
    return se.match_total(se.keyword_hits(sales_of_day(spark, data_dir, day), keyword))


def gender_facet(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY,
                 keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """The ten most frequent buyer genders among the hits."""
    return se.gender_facet(se.keyword_hits(sales_of_day(spark, data_dir, day), keyword))


def age_facet(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY,
              keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """The 150 most frequent buyer ages among the hits."""
    return se.age_facet(se.keyword_hits(sales_of_day(spark, data_dir, day), keyword))


def age_shares(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY,
               keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Percent of hits under 20, 20 to 29 and 30 or more."""
    return se.age_shares(age_facet(spark, data_dir, day, keyword))


def gender_shares(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY,
                  keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Percent of hits bought by male and by female users."""
    return se.gender_shares(gender_facet(spark, data_dir, day, keyword))


def rank_hits(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY,
              keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """The ten best hits by BM25 over the date's sale lines."""
    return se.rank_hits(sales_of_day(spark, data_dir, day), keyword)


def page_hits(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY,
              keyword: str = DEFAULT_KEYWORD, page: int = 2, size: int = 10) -> DataFrame:
    """One page of hits in BM25 order; page and size are one-based and positive."""
    return (se.page_hits(sales_of_day(spark, data_dir, day), keyword, page, size)
            .select("rank", "order_detail_id", "score"))


def sale_search(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY,
                keyword: str = DEFAULT_KEYWORD, page: int = 1, size: int = 10) -> DataFrame:
    """The search endpoint over one date's sale rows.

    The date's rows are built once and written to the checkpoint folder,
    since the hit count, the shares and the ranked page all read them.
    """
    checkpoint_root(spark)
    docs = sales_of_day(spark, data_dir, day).checkpoint(eager=True)
    return se.sale_search(docs, keyword, page, size)


def search_facets_by_keyword(spark: SparkSession, data_dir: str,
                             keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Hit totals and age and gender shares for each keyword, over all dates."""
    docs = sal.sale_details(order_info(spark, data_dir), order_detail(spark, data_dir),
                            user_info(spark, data_dir), tolerance_s=None)
    return se.search_facets_by_keyword(docs, keywords)


# The checking SQL below tokenizes with RE2: each Han character alone, else
# maximal runs of letters and digits that are not Han.
_HITS_SQL = "WITH sale AS (" + SALE_TABLE_SQL + r"""),
docs AS (SELECT * FROM sale WHERE dt = DATE '2024-03-10'),
hits AS (SELECT * FROM docs
         WHERE len(list_intersect(regexp_extract_all(lower(sku_name), '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+'),
                                  regexp_extract_all(lower('red widget'), '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+'))) > 0)
"""

KEYWORD_MATCH_SQL = _HITS_SQL + "SELECT order_detail_id, sku_name, user_gender, user_age FROM hits"

MATCH_TOTAL_SQL = _HITS_SQL + "SELECT count(*) AS total FROM hits"

GENDER_FACET_SQL = _HITS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_gender) AS INTEGER) AS rank, user_gender, count(*) AS hits
FROM hits WHERE user_gender IS NOT NULL GROUP BY user_gender
ORDER BY hits DESC, user_gender LIMIT 10
"""

AGE_FACET_SQL = _HITS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_age) AS INTEGER) AS rank, user_age, count(*) AS hits
FROM hits WHERE user_age IS NOT NULL GROUP BY user_age
ORDER BY hits DESC, user_age LIMIT 150
"""

AGE_SHARES_SQL = _HITS_SQL + """,
f AS (SELECT user_age, count(*) AS hits FROM hits WHERE user_age IS NOT NULL GROUP BY user_age
      ORDER BY hits DESC, user_age LIMIT 150),
s AS (SELECT sum(hits) AS n, sum(hits) FILTER (WHERE user_age < 20) AS u,
             sum(hits) FILTER (WHERE user_age BETWEEN 20 AND 29) AS m FROM f),
p AS (SELECT n, coalesce(u, 0) AS u, coalesce(m, 0) AS m FROM s)
SELECT 1 AS position, 'under_20' AS band, CASE WHEN n > 0 THEN floor(u * 10000 / n + 0.5 - CASE WHEN (u * 20000) % (2 * n) = n AND floor(u * 10000 / n) % 2 = 0 THEN 1 ELSE 0 END) / 100.0 END AS value FROM p
UNION ALL
SELECT 2, '20_to_29', CASE WHEN n > 0 THEN floor(m * 10000 / n + 0.5 - CASE WHEN (m * 20000) % (2 * n) = n AND floor(m * 10000 / n) % 2 = 0 THEN 1 ELSE 0 END) / 100.0 END FROM p
UNION ALL
SELECT 3, '30_plus', CASE WHEN n > 0 THEN floor((n - u - m) * 10000 / n + 0.5 - CASE WHEN ((n - u - m) * 20000) % (2 * n) = n AND floor((n - u - m) * 10000 / n) % 2 = 0 THEN 1 ELSE 0 END) / 100.0 END FROM p
"""

GENDER_SHARES_SQL = _HITS_SQL + """,
f AS (SELECT user_gender, count(*) AS hits FROM hits WHERE user_gender IS NOT NULL GROUP BY user_gender
      ORDER BY hits DESC, user_gender LIMIT 10),
p AS (SELECT sum(hits) AS n, coalesce(sum(hits) FILTER (WHERE user_gender = 'F'), 0) AS fe FROM f)
SELECT 1 AS position, 'male' AS gender, CASE WHEN n > 0 THEN floor((n - fe) * 10000 / n + 0.5 - CASE WHEN ((n - fe) * 20000) % (2 * n) = n AND floor((n - fe) * 10000 / n) % 2 = 0 THEN 1 ELSE 0 END) / 100.0 END AS value FROM p
UNION ALL
SELECT 2, 'female', CASE WHEN n > 0 THEN floor(fe * 10000 / n + 0.5 - CASE WHEN (fe * 20000) % (2 * n) = n AND floor(fe * 10000 / n) % 2 = 0 THEN 1 ELSE 0 END) / 100.0 END FROM p
"""

_RANKED_SQL = "WITH sale AS (" + SALE_TABLE_SQL + r"""),
docs AS (SELECT order_detail_id, sku_name,
                regexp_extract_all(lower(sku_name), '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+') AS tok
         FROM sale WHERE dt = DATE '2024-03-10'),
q AS (SELECT DISTINCT unnest(regexp_extract_all(lower('red widget'), '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+')) AS t),
st AS (SELECT count(*) AS n, avg(len(tok)) AS avgdl FROM docs),
dfq AS (SELECT q.t, count(*) FILTER (WHERE list_contains(docs.tok, q.t)) AS nt FROM q, docs GROUP BY q.t),
tf AS (SELECT d.order_detail_id, d.sku_name, len(d.tok) AS dl, q.t,
              len(list_filter(d.tok, lambda x: x = q.t)) AS tf FROM docs d, q),
sc AS (SELECT tf.order_detail_id, tf.sku_name,
              sum(ln(1 + (st.n - dfq.nt + 0.5) / (dfq.nt + 0.5)) * tf.tf * 2.2
                  / (tf.tf + 1.2 * (0.25 + 0.75 * tf.dl / st.avgdl))) AS raw
       FROM tf JOIN dfq ON tf.t = dfq.t, st GROUP BY 1, 2),
r AS (SELECT order_detail_id, sku_name, round(raw, 6) AS score,
             row_number() OVER (ORDER BY round(raw, 6) DESC, order_detail_id) AS rank
      FROM sc WHERE raw > 0)
"""

RANK_HITS_SQL = _RANKED_SQL + """
SELECT CAST(rank AS INTEGER) AS rank, order_detail_id, sku_name, score FROM r WHERE rank <= 10
"""

PAGE_HITS_SQL = _RANKED_SQL + """
SELECT rank, order_detail_id, score FROM r WHERE rank BETWEEN 11 AND 20
"""

SEARCH_FACETS_BY_KEYWORD_SQL = "WITH sale AS (" + SALE_BACKFILL_SQL + r"""),
kw AS (SELECT DISTINCT unnest(['red widget', '手机', 'running shoes', 'Kettle', '蓝色 背包']) AS keyword),
h AS (SELECT kw.keyword, s.* FROM kw, sale s
      WHERE len(list_intersect(regexp_extract_all(lower(s.sku_name), '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+'),
                               regexp_extract_all(lower(kw.keyword), '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+'))) > 0),
tot AS (SELECT keyword, count(*) AS total FROM h GROUP BY keyword),
af AS (SELECT keyword, user_age, hits FROM (
         SELECT keyword, user_age, count(*) AS hits,
                row_number() OVER (PARTITION BY keyword ORDER BY count(*) DESC, user_age) AS r
         FROM h WHERE user_age IS NOT NULL GROUP BY keyword, user_age) WHERE r <= 150),
a AS (SELECT keyword, sum(hits) AS n, coalesce(sum(hits) FILTER (WHERE user_age < 20), 0) AS u,
             coalesce(sum(hits) FILTER (WHERE user_age BETWEEN 20 AND 29), 0) AS m FROM af GROUP BY keyword),
gf AS (SELECT keyword, user_gender, hits FROM (
         SELECT keyword, user_gender, count(*) AS hits,
                row_number() OVER (PARTITION BY keyword ORDER BY count(*) DESC, user_gender) AS r
         FROM h WHERE user_gender IS NOT NULL GROUP BY keyword, user_gender) WHERE r <= 10),
g AS (SELECT keyword, sum(hits) AS gn, coalesce(sum(hits) FILTER (WHERE user_gender = 'F'), 0) AS fe
      FROM gf GROUP BY keyword)
SELECT kw.keyword, coalesce(tot.total, 0) AS total,
  CASE WHEN n > 0 THEN floor(u * 10000 / n + 0.5 - CASE WHEN (u * 20000) % (2 * n) = n AND floor(u * 10000 / n) % 2 = 0 THEN 1 ELSE 0 END) / 100.0 END AS under_20,
  CASE WHEN n > 0 THEN floor(m * 10000 / n + 0.5 - CASE WHEN (m * 20000) % (2 * n) = n AND floor(m * 10000 / n) % 2 = 0 THEN 1 ELSE 0 END) / 100.0 END AS age_20_to_29,
  CASE WHEN n > 0 THEN floor((n - u - m) * 10000 / n + 0.5 - CASE WHEN ((n - u - m) * 20000) % (2 * n) = n AND floor((n - u - m) * 10000 / n) % 2 = 0 THEN 1 ELSE 0 END) / 100.0 END AS age_30_plus,
  CASE WHEN gn > 0 THEN floor((gn - fe) * 10000 / gn + 0.5 - CASE WHEN ((gn - fe) * 20000) % (2 * gn) = gn AND floor((gn - fe) * 10000 / gn) % 2 = 0 THEN 1 ELSE 0 END) / 100.0 END AS male,
  CASE WHEN gn > 0 THEN floor(fe * 10000 / gn + 0.5 - CASE WHEN (fe * 20000) % (2 * gn) = gn AND floor(fe * 10000 / gn) % 2 = 0 THEN 1 ELSE 0 END) / 100.0 END AS female
FROM kw LEFT JOIN tot USING (keyword) LEFT JOIN a USING (keyword) LEFT JOIN g USING (keyword)
"""
