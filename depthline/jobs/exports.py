"""Export reports and message tables for downstream systems."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Preserve whitespace in symbols, distinguish empty strings from null, and allow multiline JSON.
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export(
    df: DataFrame, path: str, fmt: str = "parquet", sorted_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a new directory as Parquet, ORC, JSON or CSV, and read it back.

    Fails if the directory exists. ``sorted_by`` sorts each file, enabling data skipping by symbol
    without partitioning the output by symbol or a shuffle skewed by high-volume symbols.
    """
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    if fmt == "csv":
        options |= _LOSSLESS_CSV_OPTIONS
    output_df = df.sortWithinPartitions(*sorted_by) if sorted_by else df
    output_df.write.format(fmt).options(**options).save(path)
    return (
        df.sparkSession.read.schema(df.schema).format(fmt).options(**options).load(path)
    )
