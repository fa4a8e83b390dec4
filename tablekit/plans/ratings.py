"""Rating lines ``user::movie::rating::epochSeconds``: parsing, quarantine and rating statistics.

Parsing is a single projection of built-in expressions (split, regular expressions, casts), so
it runs inside generated code with no Python per row. A line that does not parse is kept with
its text in the quarantine output instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.ranking import top_k
from tablekit.session import fresh_dir
from tablekit.sources.files import read_table

SEPARATOR = "::"
DECIMAL_FIELD = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*\z"
RATING_COLUMNS = ["userId", "movieId", "rating", "timestamp"]


def read_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lines, spread over the cluster when the file scans into few partitions."""
    return read_table(spark, tables_dir, "rating_lines")


def parse_rating_lines(lines: DataFrame, text_col: str = "value", on_bad: str = "quarantine") -> DataFrame:
    """Every line with its typed fields and ``parsed``; fields are null where a line fails.

    Trailing empty fields are removed first, then the line must have exactly four fields:
    integer user and movie ids (32-bit), a decimal rating and an integer timestamp. Spaces
    around a field are allowed. With ``on_bad="fail"`` the first line that does not parse
    fails the job (its text is in the error) instead of being set aside.

    The work is three stacked projections (split once, type each field once, then check), so
    no field is parsed twice; the ``parsed`` check only reads typed columns, and a filter on it
    never repeats the parsing.
    """
    split = lines.select(
        F.col(text_col).alias("value"),
        F.split(F.regexp_replace(F.col(text_col), r"(::)+\z", ""), SEPARATOR).alias("_fields"),
    )
    rating_text = F.get(F.col("_fields"), 2)
    typed = split.select(
        "value",
        (F.size("_fields") == 4).alias("_four"),
        F.get(F.col("_fields"), 0).try_cast("int").alias("_user"),
        F.get(F.col("_fields"), 1).try_cast("int").alias("_movie"),
        F.when(rating_text.rlike(DECIMAL_FIELD), rating_text.try_cast("float")).alias("_rating"),
        F.get(F.col("_fields"), 3).try_cast("long").alias("_ts"),
    )
    ok = F.coalesce(
        F.col("_four")
        & F.col("_user").isNotNull()
        & F.col("_movie").isNotNull()
        & F.col("_rating").isNotNull()
        & F.col("_ts").isNotNull(),
        F.lit(False),
    )
    if on_bad not in ("quarantine", "fail"):
        raise ValueError("on_bad must be 'quarantine' or 'fail'")
    if on_bad == "fail":
        message = F.concat(F.lit("unparseable rating line: "), F.col("value"))
        ok = F.when(ok, F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    return typed.select(
        "value",
        F.when(ok, F.col("_user")).alias("userId"),
        F.when(ok, F.col("_movie")).alias("movieId"),
        F.when(ok, F.col("_rating")).alias("rating"),
        F.when(ok, F.col("_ts")).alias("timestamp"),
        ok.alias("parsed"),
    )


def parsed_ratings(parsed: DataFrame) -> DataFrame:
    """The typed rows of lines that parse.

    Rows are emitted flatMap-style (explode of a zero- or one-element array) rather than
    filtered: a filter on ``parsed`` would be pushed below the projections and repeat the
    whole parse inside the predicate.
    """
    row = F.when(F.col("parsed"), F.array(F.struct(*RATING_COLUMNS)))
    return parsed.select(F.explode(row).alias("_r")).select("_r.*")


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """The text of lines that do not parse, once per occurrence."""
    return parsed.select(F.explode(F.when(~F.col("parsed"), F.array(F.col("value")))).alias("value"))


def parse_report(parsed: DataFrame) -> DataFrame:
    """Counts of parsed and quarantined lines, in one pass."""
    return parsed.agg(
        F.count_if(F.col("parsed")).alias("parsed_lines"),
        F.count_if(~F.col("parsed")).alias("quarantined_lines"),
    )


def ratings_from_lines(lines: DataFrame) -> DataFrame:
    return parsed_ratings(parse_rating_lines(lines))


def ingest_rating_lines(spark: SparkSession, lines: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse once and write one new table ``output_dir/lines`` with a ``status`` partition:
    ``rating`` rows hold the typed fields, ``quarantine`` rows the text of lines that do not
    parse. Returns the ratings, the quarantined lines and a one-row count report, all read
    from the written table, so later steps never parse again and a lost executor recomputes
    from the table rather than the raw text.
    """
    parsed = parse_rating_lines(lines)
    status = F.when(F.col("parsed"), F.lit("rating")).otherwise(F.lit("quarantine"))
    (
        parsed.select(
            F.when(~F.col("parsed"), F.col("value")).alias("value"),
            *[F.col(c) for c in RATING_COLUMNS],
            status.alias("status"),
        )
        .write.partitionBy("status")
        .parquet(f"{output_dir}/lines")
    )
    table = spark.read.parquet(f"{output_dir}/lines")
    good = table.where(F.col("status") == "rating").select(*RATING_COLUMNS)
    bad = table.where(F.col("status") == "quarantine").select("value")
    report = table.agg(
        F.count_if(F.col("status") == "rating").alias("parsed_lines"),
        F.count_if(F.col("status") == "quarantine").alias("quarantined_lines"),
    )
    return good, bad, report


def distinct_raters(ratings: DataFrame) -> DataFrame:
    return ratings.select("userId").distinct()


def distinct_rated_movies(ratings: DataFrame) -> DataFrame:
    return ratings.select("movieId").distinct()


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: ratings, distinct movies, mean rating and time range.

    The distinct count is planned as a de-duplication of (user, movie) pairs before the per-user
    aggregation, so a very active user is spread over many tasks.
    """
    return ratings.groupBy("userId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("movieId").alias("n_movies"),
        F.try_divide(F.sum(F.col("rating").cast("double")), F.count("rating")).alias("mean_rating"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def movie_popularity_top10(ratings: DataFrame, k: int = 10) -> DataFrame:
    per_movie = ratings.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.try_divide(F.sum(F.col("rating").cast("double")), F.count("rating")).alias("mean_rating"),
    )
    return top_k(per_movie, [F.desc("n_ratings"), F.asc("movieId")], k)


def rating_value_counts(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_raters_per_movie(ratings: DataFrame) -> DataFrame:
    """Distinct users per movie, counted in two phases: (movie, user) pairs are de-duplicated
    map-side and per pair partition, then counted per movie.

    This meets any error bound (it is exact), and with many movies it is also the cheaper
    plan: a distinct-count sketch at 1% error holds kilobytes per group in every task, so many
    small groups would shuffle far more sketch bytes than de-duplicated pairs. For few groups of
    very high cardinality use :func:`tablekit.operators.sketches.distinct_estimate_per_group`.
    """
    pairs = ratings.select("movieId", "userId").where(F.col("userId").isNotNull()).distinct()
    return pairs.groupBy("movieId").agg(F.count(F.lit(1)).alias("est_users"))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """The latest rating of each user for each movie; of several at that time, the highest."""
    latest = F.max(F.struct("timestamp", "rating"))
    return ratings.groupBy("userId", "movieId").agg(latest.alias("latest")).select(
        "userId", "movieId", "latest.rating", "latest.timestamp"
    )


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings_from_lines(read_rating_lines(spark, tables_dir))


def run_parse_rating_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse, set unparseable lines aside in a quarantine table, and return the ratings.

    ``output_dir`` gets both tables and, in ``report``, the number of lines in each.
    """
    output_dir = output_dir or fresh_dir(spark, "rating-lines")
    good, _, report = ingest_rating_lines(spark, read_rating_lines(spark, tables_dir), output_dir)
    report.write.json(f"{output_dir}/report")
    return good


def run_rating_parse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of parsed and quarantined lines, in one pass over the lines."""
    return parse_report(parse_rating_lines(read_rating_lines(spark, tables_dir)))


def run_quarantined_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of every line that does not parse, once per occurrence."""
    return quarantined_lines(parse_rating_lines(read_rating_lines(spark, tables_dir)))


def run_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_raters(_ratings(spark, tables_dir))


def run_distinct_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_rated_movies(_ratings(spark, tables_dir))


def run_user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_rating_stats(_ratings(spark, tables_dir))


def run_current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_ratings(_ratings(spark, tables_dir))


def run_movie_popularity_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_popularity_top10(_ratings(spark, tables_dir))


def run_rating_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_value_counts(_ratings(spark, tables_dir))


def run_approx_distinct_raters_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_raters_per_movie(_ratings(spark, tables_dir))


PARSED_RATINGS_SQL = r"""
WITH f AS (
  SELECT string_split(regexp_replace(value, '(::)+$', ''), '::') AS p FROM rating_lines
), t AS (
  SELECT len(p) AS k,
         TRY_CAST(regexp_extract(p[1], '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS userId,
         TRY_CAST(regexp_extract(p[2], '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS movieId,
         TRY_CAST(regexp_extract(p[3], '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS FLOAT) AS rating,
         TRY_CAST(regexp_extract(p[4], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS timestamp
  FROM f
)
SELECT userId, movieId, rating, timestamp FROM t
WHERE k = 4 AND userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
  AND timestamp IS NOT NULL
"""

PARSE_RATING_LINES_SQL = PARSED_RATINGS_SQL

RATING_PARSE_REPORT_SQL = f"""
SELECT (SELECT COUNT(*) FROM ({PARSED_RATINGS_SQL})) AS parsed_lines,
       (SELECT COUNT(*) FROM rating_lines) - (SELECT COUNT(*) FROM ({PARSED_RATINGS_SQL})) AS quarantined_lines
"""

QUARANTINED_RATING_LINES_SQL = r"""
WITH f AS (
  SELECT value, string_split(regexp_replace(value, '(::)+$', ''), '::') AS p FROM rating_lines
), t AS (
  SELECT value, len(p) = 4
         AND TRY_CAST(regexp_extract(p[1], '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NOT NULL
         AND TRY_CAST(regexp_extract(p[2], '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NOT NULL
         AND TRY_CAST(regexp_extract(p[3], '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS FLOAT) IS NOT NULL
         AND TRY_CAST(regexp_extract(p[4], '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NOT NULL AS ok
  FROM f
)
SELECT value FROM t WHERE NOT COALESCE(ok, FALSE)
"""

DISTINCT_RATERS_SQL = f"SELECT DISTINCT userId FROM ({PARSED_RATINGS_SQL})"

DISTINCT_RATED_MOVIES_SQL = f"SELECT DISTINCT movieId FROM ({PARSED_RATINGS_SQL})"

USER_RATING_STATS_SQL = f"""
SELECT userId, COUNT(*) AS n_ratings, COUNT(DISTINCT movieId) AS n_movies,
       SUM(CAST(rating AS DOUBLE)) / COUNT(rating) AS mean_rating,
       MIN(timestamp) AS first_ts, MAX(timestamp) AS last_ts
FROM ({PARSED_RATINGS_SQL}) GROUP BY userId
"""

CURRENT_RATINGS_SQL = f"""
SELECT userId, movieId, rating, timestamp FROM ({PARSED_RATINGS_SQL})
QUALIFY ROW_NUMBER() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, rating DESC) = 1
"""

MOVIE_POPULARITY_TOP10_SQL = f"""
WITH m AS (
  SELECT movieId, COUNT(*) AS n_ratings, SUM(CAST(rating AS DOUBLE)) / COUNT(rating) AS mean_rating
  FROM ({PARSED_RATINGS_SQL}) GROUP BY movieId
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_ratings DESC, movieId) AS INTEGER) AS rank,
       movieId, n_ratings, mean_rating
FROM m ORDER BY n_ratings DESC, movieId LIMIT 10
"""

RATING_VALUE_COUNTS_SQL = f"""
SELECT rating, COUNT(*) AS n FROM ({PARSED_RATINGS_SQL}) GROUP BY rating
"""

APPROX_DISTINCT_RATERS_PER_MOVIE_SQL = f"""
SELECT movieId, COUNT(DISTINCT userId) AS est_users FROM ({PARSED_RATINGS_SQL}) GROUP BY movieId
"""

EXACT_DISTINCT_RATERS_PER_MOVIE_SQL = f"""
SELECT movieId, COUNT(DISTINCT userId) AS exact_users FROM ({PARSED_RATINGS_SQL}) GROUP BY movieId
"""
