"""Feature vectors from LIBSVM text held in a table column.

Lines are parsed with built-in expressions into ``label, size, indices, values`` (the sparse
form, 0-based indices), and stay sparse as MLlib vectors, so wide data costs what its entries cost.
All of it runs in the JVM; only the vector size, a single aggregate, reaches the driver.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablekit.session import fresh_dir


def parse_libsvm_lines(lines: DataFrame, text_col: str = "value", size: int | None = None) -> DataFrame:
    """One row per non-empty line: ``label double, size int, indices array<int>, values array<double>``.

    The first token is the label; the rest are ``index:value`` pairs with 1-based indices.
    ``size`` is the largest index in the whole input unless given.
    """
    tokens = F.split(F.trim(F.regexp_replace(F.col(text_col), r"\s+", " ")), " ")
    pairs = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    parsed = lines.where(F.col(text_col).rlike(r"\S")).select(
        F.get(tokens, 0).cast("double").alias("label"),
        F.transform(pairs, lambda p: (F.substring_index(p, ":", 1).cast("int") - 1)).alias("indices"),
        F.transform(pairs, lambda p: F.substring_index(p, ":", -1).cast("double")).alias("values"),
    )
    if size is None:
        largest = parsed.agg(F.max(F.array_max("indices"))).first()[0]
        size = 0 if largest is None else int(largest) + 1
    return parsed.select("label", F.lit(size).cast("int").alias("size"), "indices", "values")


def with_features(points: DataFrame, output_col: str = "features", non_negative: bool = False) -> DataFrame:
    """``points`` (label, size, indices, values) plus a column of sparse MLlib vectors.

    Expressions cannot make a vector, but a Parquet file stores one as a plain struct. So the rows
    are written once, to the shared checkpoint folder, and read back with the vector type. With
    ``non_negative``, a negative value fails the job; so does an index that a line repeats.
    """
    pairs = F.array_sort(F.arrays_zip("indices", "values"))
    values = pairs["values"]
    if non_negative:
        message = F.lit("negative feature value; multinomial naive Bayes needs values >= 0")
        failed = F.raise_error(message).cast("array<double>")
        values = F.when(F.exists("values", lambda v: v < 0), failed).otherwise(values)
    sparse = F.struct(
        F.lit(0).cast("byte").alias("type"), F.col("size"), pairs["indices"].alias("indices"), values.alias("values")
    )
    path = fresh_dir(points.sparkSession, "vectors")
    points.withColumn(output_col, sparse).write.parquet(path)
    fields = [field for field in points.schema.fields if field.name != output_col]
    schema = StructType([*fields, StructField(output_col, VectorUDT())])
    return points.sparkSession.read.schema(schema).parquet(path)
