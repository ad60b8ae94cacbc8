"""Search reports over movie overviews (``movies``: id, name, year, overview, popularity)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgraph.operators import text as X
from tabgraph.session import read_table, scratch_path

# DuckDB form of the tokeniser: ASCII-only lowering, then runs of [a-z0-9] or non-ASCII.
_POSTINGS_CTE = r"""
toks AS (SELECT id, regexp_extract_all(
            translate(overview, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[a-z0-9\x{80}-\x{10FFFF}]+') AS t FROM movies),
postings AS (SELECT unnest(t) AS term, id, (generate_subscripts(t, 1) - 1)::INT AS pos FROM toks)
"""

MOVIE_POSTINGS_SQL = "WITH " + _POSTINGS_CTE + "SELECT term, id, pos FROM postings"


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def movie_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional word index of all overviews."""
    return X.build_postings(_movies(spark, data_dir), "id", "overview")


def store_index(spark: SparkSession, data_dir: str) -> str:
    """Store the word index of all overviews for searches; returns its path."""
    path = scratch_path(spark, "movie-index")
    X.write_index(movie_index(spark, data_dir), path)
    return path


def movie_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the positional index, store it ordered by term and read it back."""
    return X.read_index(spark, store_index(spark, data_dir)).select("term", "id", "pos")


MOVIE_PREFIX_MATCHES_SQL = """
SELECT id FROM movies
WHERE translate(left(overview, 4), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = 'when'
"""


def movie_prefix_matches(spark: SparkSession, data_dir: str, prefix: str = "when") -> DataFrame:
    """Movies whose overview begins with ``prefix``, ignoring ASCII case."""
    return X.prefix_match(_movies(spark, data_dir), "overview", prefix).select("id")


MOVIE_PREFIX_COUNT_SQL = f"SELECT count(*)::BIGINT AS n_movies FROM ({MOVIE_PREFIX_MATCHES_SQL})"


def movie_prefix_count(spark: SparkSession, data_dir: str, prefix: str = "when") -> DataFrame:
    """How many overviews begin with ``prefix``, ignoring ASCII case."""
    return X.prefix_match(_movies(spark, data_dir), "overview", prefix).agg(F.count(F.lit(1)).alias("n_movies"))


MOVIE_NEAR_SEARCH_SQL = (
    "WITH "
    + _POSTINGS_CTE
    + """
SELECT DISTINCT a.id FROM postings a JOIN postings b ON a.id = b.id
WHERE a.term = 'hate' AND b.term = 'love' AND abs(a.pos - b.pos) BETWEEN 1 AND 8
"""
)


def movie_near_search(spark: SparkSession, data_dir: str, a: str = "hate", b: str = "love", gap: int = 7) -> DataFrame:
    """Movies whose overview has ``a`` and ``b`` within ``gap`` tokens of each other, either order."""
    return X.near_search(X.read_index(spark, store_index(spark, data_dir), [a, b]), a, b, gap).orderBy("id")
