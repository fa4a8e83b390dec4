"""Shipments of books: nested JSON records flattened to one row per book, titles that the catalogue
lacks, sales per author, and titles that are often shipped together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import strip_space
from tablekit.plans.books import read_books
from tablekit.sources.files import read_json, read_table

_PARTY = "struct<name: string, city: string, state: string, country: string>"
SHIPMENT_SCHEMA = (
    f"shipmentId bigint, date string, supplier {_PARTY}, customer {_PARTY}, books array<struct<title: string, qty: bigint>>"
)


def read_shipment_files(spark: SparkSession, path: str) -> DataFrame:
    """Shipments from JSON files, each with one object or an array of objects over several lines."""
    return read_json(spark, path, schema=SHIPMENT_SCHEMA, multiline=True)


def shipment_books(shipments: DataFrame) -> DataFrame:
    """One row per entry of each shipment's list of books; shipments without books give none."""
    parties = [F.col(f"{who}.{part}").alias(f"{who}_{part}") for who in ("supplier", "customer") for part in ("name", "city", "state", "country")]
    entries = shipments.select("shipmentId", "date", *parties, F.explode("books").alias("book"))
    return entries.select("*", "book.title", "book.qty").drop("book")


def title_key(title: F.Column) -> F.Column:
    """Titles that differ in case and outer white space only have equal keys."""
    return F.upper(strip_space(title))


def titles_per_shipment(shipments: DataFrame) -> DataFrame:
    """``title_key``, ``shipmentId`` and ``copies``, one row per title of a shipment.

    Shipments with the same id count once, and entries without a title are left out.
    """
    entries = shipments.dropDuplicates(["shipmentId"]).select("shipmentId", F.inline("books"))
    entries = entries.withColumn("title_key", title_key(F.col("title"))).where(F.col("title_key").isNotNull())
    return entries.groupBy("title_key", "shipmentId").agg(F.sum("qty").alias("copies"))


def uncatalogued_titles(shipments: DataFrame, books: DataFrame) -> DataFrame:
    """Shipped titles that the catalogue lacks, with their shipments and copies."""
    titles = titles_per_shipment(shipments).groupBy("title_key").agg(F.count(F.lit(1)).alias("n_shipments"), F.sum("copies").alias("copies"))
    known = books.select(title_key(F.col("title")).alias("title_key")).distinct()
    return titles.join(known, "title_key", "left_anti")


def author_sales(shipments: DataFrame, books: DataFrame, authors: DataFrame) -> DataFrame:
    """Per author of the catalogue: titles, titles shipped, shipments with any of them, and copies.

    A title of several authors counts for each. Books without an author belong to author 0.
    """
    shipped = titles_per_shipment(shipments)
    titles = books.select(F.coalesce("authorId", F.lit(0)).cast("long").alias("authorId"), title_key(F.col("title")).alias("title_key")).distinct()
    # Titles are summed before they meet their authors, so a title of many shipments is one row.
    totals = shipped.groupBy("title_key").agg(F.sum("copies").alias("copies"), F.lit(1).alias("shipped"))
    none = F.lit(0).cast("long")
    sales = titles.join(totals, "title_key", "left").groupBy("authorId").agg(
        F.count("title_key").alias("n_titles"), F.count("shipped").alias("n_shipped_titles"), F.coalesce(F.sum("copies"), none).alias("copies")
    )
    shipments_of = titles.join(shipped, "title_key").select("authorId", "shipmentId").distinct().groupBy("authorId").agg(F.count(F.lit(1)).alias("n_shipments"))
    names = authors.select(F.col("id").cast("long").alias("authorId"), F.concat("lname", F.lit(", "), "fname").alias("author_name"))
    return sales.join(shipments_of, "authorId", "left").join(names, "authorId", "left").select(
        "authorId", "author_name", "n_titles", "n_shipped_titles", F.coalesce("n_shipments", none).alias("n_shipments"), "copies"
    )


def titles_shipped_together(shipments: DataFrame, min_together: int = 2) -> DataFrame:
    """Pairs of titles that at least ``min_together`` shipments list, with how strongly each suggests the other.

    ``confidence_ab`` is the share of the shipments with the first title that also list the second.
    ``lift`` compares the pair with what chance would give. Titles in fewer shipments than a pair needs
    are dropped before pairs are made.
    """
    listed = titles_per_shipment(shipments).select("title_key", "shipmentId")
    n = listed.select("shipmentId").distinct().count()
    often = listed.groupBy("title_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_together)
    left = listed.join(often, "title_key").select("shipmentId", F.col("title_key").alias("title_a"), F.col("n").alias("n_a"))
    right = left.select("shipmentId", F.col("title_a").alias("title_b"), F.col("n_a").alias("n_b"))
    pairs = left.join(right, "shipmentId").where(F.col("title_a") < F.col("title_b")).groupBy("title_a", "title_b").agg(
        F.count(F.lit(1)).alias("n_together"), F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b")
    )
    return pairs.where(F.col("n_together") >= min_together).select(
        "title_a",
        "title_b",
        "n_together",
        "n_a",
        "n_b",
        (F.col("n_together") / F.col("n_a")).alias("confidence_ab"),
        (F.col("n_together") / F.col("n_b")).alias("confidence_ba"),
        (F.col("n_together") * F.lit(float(n)) / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


def run_author_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    shipments, books, authors = (read_table(spark, tables_dir, name) for name in ("shipments", "books", "authors"))
    return author_sales(shipments, books, authors)


def run_titles_shipped_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return titles_shipped_together(read_table(spark, tables_dir, "shipments"))


def run_uncatalogued_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uncatalogued_titles(read_table(spark, tables_dir, "shipments"), read_books(spark, tables_dir))


SHIPMENT_BOOKS_SQL = """
SELECT shipmentId, date, supplier.name AS supplier_name, supplier.city AS supplier_city,
       supplier.state AS supplier_state, supplier.country AS supplier_country, customer.name AS customer_name,
       customer.city AS customer_city, customer.state AS customer_state, customer.country AS customer_country,
       b.title AS title, b.qty AS qty
FROM (SELECT *, unnest(books) AS b FROM shipments)
"""

UNCATALOGUED_TITLES_SQL = r"""
WITH s AS (
  SELECT shipmentId, unnest(books) AS b FROM (SELECT DISTINCT ON (shipmentId) * FROM shipments)
), e AS (
  SELECT shipmentId, upper(regexp_replace(b.title, '^\s+|\s+$', '', 'g')) AS title_key, b.qty AS qty FROM s
)
SELECT title_key, COUNT(DISTINCT shipmentId) AS n_shipments, CAST(SUM(qty) AS BIGINT) AS copies
FROM e WHERE title_key IS NOT NULL AND title_key NOT IN (
  SELECT upper(regexp_replace(title, '^\s+|\s+$', '', 'g')) FROM books WHERE title IS NOT NULL
) GROUP BY title_key
"""

TITLES_PER_SHIPMENT_SQL = r"""
SELECT title_key, shipmentId, SUM(qty) AS copies FROM (
  SELECT shipmentId, upper(regexp_replace(b.title, '^\s+|\s+$', '', 'g')) AS title_key, b.qty AS qty
  FROM (SELECT shipmentId, unnest(books) AS b FROM (SELECT DISTINCT ON (shipmentId) * FROM shipments))
) WHERE title_key IS NOT NULL GROUP BY ALL
"""

AUTHOR_SALES_SQL = rf"""
WITH e AS ({TITLES_PER_SHIPMENT_SQL}), t AS (
  SELECT DISTINCT COALESCE(authorId, 0) AS authorId, upper(regexp_replace(title, '^\s+|\s+$', '', 'g')) AS title_key FROM books
)
SELECT t.authorId, any_value(a.lname || ', ' || a.fname) AS author_name, COUNT(DISTINCT t.title_key) AS n_titles,
       COUNT(DISTINCT e.title_key) AS n_shipped_titles, COUNT(DISTINCT shipmentId) AS n_shipments,
       CAST(COALESCE(SUM(copies), 0) AS BIGINT) AS copies
FROM t LEFT JOIN e USING (title_key) LEFT JOIN authors a ON a.id = t.authorId GROUP BY t.authorId
"""

TITLES_SHIPPED_TOGETHER_SQL = f"""
WITH e AS ({TITLES_PER_SHIPMENT_SQL}), t AS (SELECT title_key, COUNT(*) AS n FROM e GROUP BY title_key), p AS (
  SELECT a.title_key AS title_a, b.title_key AS title_b, COUNT(*) AS n_together
  FROM e a JOIN e b ON a.shipmentId = b.shipmentId AND a.title_key < b.title_key GROUP BY ALL HAVING COUNT(*) >= 2
)
SELECT title_a, title_b, n_together, x.n AS n_a, y.n AS n_b, n_together / x.n AS confidence_ab, n_together / y.n AS confidence_ba,
       n_together * (SELECT COUNT(DISTINCT shipmentId) FROM e) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM p JOIN t x ON x.title_key = title_a JOIN t y ON y.title_key = title_b
"""
