"""Reader for corpus tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following tables, including any extra columns.

    - ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
    - ``labels``: ``doc_id``, ``toxic`` (0 or 1), for a subset of the documents
    - ``pages``: ``page_id``, ``url``
    - ``embeddings``: ``vec_id``, ``embedding``
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
