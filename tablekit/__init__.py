"""tablekit: batch ingestion, reshaping, analytics and machine learning as Spark DataFrame jobs.

Modules:

- ``sources``: readers and writers (Parquet tables, CSV, JSON, text, LIBSVM, JDBC).
- ``functions``: column expressions (dates, text pieces, keyed hashing).
- ``operators``: table-level operators (keyed sampling and splits, salted HLL/KLL sketches per
  group, top-k, positional pairing and running maxima in stored order, one-projection renames,
  schema conforming, partition profiles).
- ``plans``: the end-to-end jobs, one module per subject, each with a DataFrame transform and a
  ``run_*`` function that reads its input tables from a folder.
- ``ml``: feature vectors, PMML tree scoring and helpers around MLlib estimators.
- ``streaming``: Structured Streaming versions of the ingestion and summary jobs.
- ``cli``: run any job by name and write its result (``python -m tablekit --list``).
"""

__version__ = "0.1.0"
