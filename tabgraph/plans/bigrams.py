"""Reports over yearly bigram counts (``bigrams``: bigram, year, occurrences, books)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgraph.operators import relational as R
from tabgraph.session import read_table, stored
from tabgraph.sources.delimited import BIGRAM_SCHEMA, read_glob, write_delimited

BIGRAM_RATIO_TOP_SQL = """
SELECT bigram, sum(occurrences) / sum(books) AS ratio FROM bigrams
WHERE occurrences >= 200 AND books >= 10
GROUP BY bigram ORDER BY ratio DESC, bigram LIMIT 10
"""


def ratio_top(bigrams: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` bigrams by total occurrences over total books, over rows with at least
    200 occurrences and 10 books; ties by bigram."""
    return R.ratio_of_sums(bigrams, "bigram", "occurrences", "books", 200, 10, k)


def bigram_ratio_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten bigrams with the highest occurrences-to-books ratio."""
    return ratio_top(read_table(spark, data_dir, "bigrams"))


def bigram_ratio_top_job(spark: SparkSession, count_files: str, out_path: str) -> DataFrame:
    """Read tab-separated yearly counts, write the top list as ``bigram TAB ratio`` lines."""
    top = ratio_top(read_glob(spark, count_files, BIGRAM_SCHEMA))
    write_delimited(top.coalesce(1), out_path)
    return top


BIGRAM_INGEST_SQL = "SELECT bigram, year, occurrences, books FROM bigrams"


def bigram_ingest_job(spark: SparkSession, count_files: str) -> DataFrame:
    """Typed read of many tab-separated count files; bad cells become null, rows are kept."""
    return read_glob(spark, count_files, BIGRAM_SCHEMA)


BIGRAM_YEAR_SERIES_SQL = """
WITH y AS (SELECT bigram, year, coalesce(sum(occurrences), 0.0) AS c FROM bigrams GROUP BY bigram, year)
SELECT bigram,
       coalesce(list(year ORDER BY year) FILTER (WHERE year IS NOT NULL), []::INT[]) AS years,
       coalesce(list(c ORDER BY year) FILTER (WHERE year IS NOT NULL), []::DOUBLE[]) AS counts,
       coalesce(sum(c) FILTER (WHERE year IS NOT NULL), 0.0) AS total
FROM y GROUP BY bigram
"""


def year_series(bigrams: DataFrame) -> DataFrame:
    """Per bigram: ascending distinct years, the occurrence sum of each year, and their total.

    Two aggregations: per (bigram, year), then one short list of years per
    bigram, so even a very frequent bigram carries one entry per year.
    """
    per_year = bigrams.groupBy("bigram", "year").agg(F.coalesce(F.sum("occurrences"), F.lit(0.0)).alias("c"))
    series = per_year.groupBy("bigram").agg(
        F.sort_array(F.collect_list(F.when(F.col("year").isNotNull(), F.struct("year", "c")))).alias("_s")
    )
    return series.select(
        "bigram",
        F.transform("_s", lambda s: s["year"]).alias("years"),
        F.transform("_s", lambda s: s["c"]).alias("counts"),
        F.aggregate("_s", F.lit(0.0), lambda acc, s: acc + s["c"]).alias("total"),
    )


def bigram_year_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bigram's yearly occurrence series and its total."""
    return year_series(read_table(spark, data_dir, "bigrams"))


# Part-of-speech marks in tokens: a whole token such as ``_NOUN_``, or a ``_TAG`` suffix on a word.
STANDALONE_TAG = r"^_(NOUN|VERB|ADJ|ADV|PRON|DET|ADP|NUM|CONJ|PRT|X)_$"
SUFFIX_TAG = r"^.+_(NOUN|VERB|ADJ|ADV|PRON|DET|ADP|NUM|CONJ|PRT|X)$"

BIGRAM_TAG_TOTALS_SQL = r"""
WITH t AS (SELECT bigram, occurrences, unnest(string_split(bigram, ' ')) AS token FROM bigrams),
     k AS (SELECT bigram, occurrences,
                  CASE WHEN regexp_matches(token, '^_(NOUN|VERB|ADJ|ADV|PRON|DET|ADP|NUM|CONJ|PRT|X)_$') THEN regexp_extract(token, '^_(NOUN|VERB|ADJ|ADV|PRON|DET|ADP|NUM|CONJ|PRT|X)_$', 1)
                       WHEN regexp_matches(token, '^.+_(NOUN|VERB|ADJ|ADV|PRON|DET|ADP|NUM|CONJ|PRT|X)$') THEN regexp_extract(token, '^.+_(NOUN|VERB|ADJ|ADV|PRON|DET|ADP|NUM|CONJ|PRT|X)$', 1) END AS tag,
                  CASE WHEN regexp_matches(token, '^_(NOUN|VERB|ADJ|ADV|PRON|DET|ADP|NUM|CONJ|PRT|X)_$') THEN 'standalone'
                       WHEN regexp_matches(token, '^.+_(NOUN|VERB|ADJ|ADV|PRON|DET|ADP|NUM|CONJ|PRT|X)$') THEN 'suffix' END AS kind
           FROM t)
SELECT tag, kind, sum(occurrences) AS occurrences, count(*) AS n_tokens, count(DISTINCT bigram) AS n_bigrams
FROM k WHERE tag IS NOT NULL GROUP BY tag, kind
"""


def tag_totals(bigrams: DataFrame) -> DataFrame:
    """Occurrences per part-of-speech tag found in bigram tokens.

    Each token of each row is checked: a whole-token tag counts as
    ``standalone``, a word with a tag suffix as ``suffix``.  Per (tag, kind):
    the occurrence sum (null counts skipped), the number of tagged tokens and
    of distinct bigrams.  The few tags form few groups; partial aggregation
    absorbs very frequent bigrams before the shuffle.
    """
    tokens = bigrams.select("bigram", "occurrences", F.explode(F.split("bigram", " ")).alias("token"))
    tagged = tokens.select(
        "bigram",
        "occurrences",
        F.when(F.col("token").rlike(STANDALONE_TAG), F.regexp_extract("token", STANDALONE_TAG, 1))
        .when(F.col("token").rlike(SUFFIX_TAG), F.regexp_extract("token", SUFFIX_TAG, 1))
        .alias("tag"),
        F.when(F.col("token").rlike(STANDALONE_TAG), F.lit("standalone"))
        .when(F.col("token").rlike(SUFFIX_TAG), F.lit("suffix"))
        .alias("kind"),
    ).where(F.col("tag").isNotNull())
    return tagged.groupBy("tag", "kind").agg(
        F.sum("occurrences").alias("occurrences"),
        F.count(F.lit(1)).alias("n_tokens"),
        F.count_distinct("bigram").alias("n_bigrams"),
    )


def bigram_tag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrence totals per part-of-speech tag in the tagged part of the bigram corpus."""
    return tag_totals(read_table(spark, data_dir, "bigrams"))


BIGRAM_COLLOCATIONS_SQL = """
WITH r AS (SELECT split_part(bigram, ' ', 1) AS first_word, split_part(bigram, ' ', 2) AS second_word, occurrences AS n FROM bigrams
           WHERE occurrences > 0 AND isfinite(occurrences) AND len(string_split(bigram, ' ')) = 2 AND bigram NOT LIKE ' %' AND bigram NOT LIKE '% '),
     p AS (SELECT first_word, second_word, sum(n) AS n FROM r GROUP BY ALL)
SELECT first_word, second_word, n AS occurrences,
       n * sum(n) OVER () / (sum(n) OVER (PARTITION BY first_word) * sum(n) OVER (PARTITION BY second_word)) AS lift
FROM p
"""


def collocations(bigrams: DataFrame) -> DataFrame:
    """How much more often two words occur together than chance would combine them.

    Rows count when their occurrences are a finite number above 0 and their text is two
    words with one space between.  The lift of a pair is its share of all
    occurrences over the product of its words' shares: 1 is what chance gives.
    """
    words = F.split("bigram", " ", -1)
    two = (F.size(words) == 2) & (words[0] != "") & (words[1] != "")
    counted = bigrams.where((F.col("occurrences") > 0) & (F.col("occurrences") < float("inf")) & two)
    pairs = counted.groupBy(words[0].alias("first_word"), words[1].alias("second_word")).agg(F.sum("occurrences").alias("occurrences"))
    pairs = stored(pairs, "word-pairs")
    total = pairs.agg(F.sum("occurrences")).first()[0] or 0.0
    first, second = (pairs.groupBy(w).agg(F.sum("occurrences").alias(f"_{w}")) for w in ("first_word", "second_word"))
    lift = F.col("occurrences") / F.col("_first_word") * (F.lit(total) / F.col("_second_word"))
    return pairs.join(first, "first_word").join(second, "second_word").select("first_word", "second_word", "occurrences", lift.alias("lift"))


def bigram_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words belong together, by lift over all years."""
    return collocations(read_table(spark, data_dir, "bigrams"))
