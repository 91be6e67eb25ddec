"""Normalize typed snapshots and raw JSON messages into a common order book schema.

A book has ``source`` and ``source_id``, which identify its origin; ``symbol``; ``ts``, the exchange
timestamp if provided; ``received_at``; and the typed sides ``bids`` and ``asks``. A book parsed
from a message also retains its ``payload`` and is flagged ``malformed`` if parsing failed.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depthline import schemas
from depthline.functions.json_text import decode_feed_side, parse_json_object
from depthline.functions.levels import SIDES
from depthline.functions.times import parse_iso
from depthline.plans.shaping import with_columns_no_inline
from depthline.sources.landed import read_landed


def read_books(
    spark: SparkSession, path: str, fmt: str = "parquet", streaming: bool = False
) -> DataFrame:
    """Read landed snapshots as order books.

    With ``fmt="json"`` each line is an object with ``seq``, ``symbol``, an ISO ``timestamp`` and
    sides of ``[price, size]`` pairs, and ``received_at`` is the file modification time.
    """
    if fmt != "json":
        return parse_snapshot_books(
            read_landed(spark, path, schemas.SNAPSHOTS_SCHEMA, fmt, streaming)
        )
    lines = read_landed(
        spark, path, schemas.build_schema(payload=schemas.STRING), "text", streaming
    )
    header = F.from_json("payload", "seq long, symbol string")
    return parse_message_books(
        lines.select(
            header["seq"].alias("message_id"),
            header["symbol"].alias("symbol"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            "payload",
        )
    )


def read_message_books(
    spark: SparkSession, path: str, fmt: str = "parquet", streaming: bool = False
) -> DataFrame:
    """Read landed feed messages as order books.

    With ``fmt="json"`` the files are JSON Lines. The raw text of a corrupt record is used as its
    payload, so that it is preserved in the quarantine table.
    """
    schema = schemas.build_schema(
        *schemas.MESSAGES_SCHEMA, _corrupt_record=schemas.STRING
    )
    messages = read_landed(spark, path, schema, fmt, streaming)
    return parse_message_books(
        messages.withColumn("payload", F.coalesce("payload", "_corrupt_record"))
    )


def parse_snapshot_books(snapshots: DataFrame) -> DataFrame:
    """Convert each snapshot to an order book row."""
    return snapshots.select(
        F.lit("parquet").alias("source"),
        F.col("seq").alias("source_id"),
        "symbol",
        "ts",
        "received_at",
        *SIDES,
        F.lit(None).cast("string").alias("payload"),
        F.lit(False).alias("malformed"),
    )


def parse_message_books(messages: DataFrame) -> DataFrame:
    """Parse each message into an order book row, flagging malformed payloads.

    A payload is valid if it is a single JSON object whose sides are each missing, null or an array
    of arrays of at least two numbers. The symbol always comes from the feed, not the payload.
    """

    def is_valid_side(side: str) -> Column:
        raw_side = F.col("_sent")[side]
        return F.col(side).isNotNull() | raw_side.isNull() | F.is_variant_null(raw_side)

    # Size estimates ignore a column added by a generator, yet shrink when it is dropped. Loads are
    # partitioned by estimated size, so add this wide column in a projection.
    parsed = messages.withColumn(
        "_sent", parse_json_object("payload", schemas.PAYLOAD_SCHEMA)
    )
    decoded = with_columns_no_inline(
        with_columns_no_inline(parsed, _sent=F.col("_sent")),
        ts=parse_iso("_sent.timestamp"),
        **{side: decode_feed_side(f"_sent.{side}") for side in SIDES},
    )
    is_valid = (
        F.col("_sent").isNotNull() & is_valid_side("bids") & is_valid_side("asks")
    )
    return decoded.select(
        F.lit("json").alias("source"),
        F.col("message_id").alias("source_id"),
        "symbol",
        "ts",
        "received_at",
        *SIDES,
        "payload",
        (~is_valid).alias("malformed"),
    )


def merge_feeds(
    *feeds: DataFrame, by_symbol: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Union several feeds, dropping malformed books and keeping duplicates.

    Each feed in ``by_symbol`` carries a single symbol, and its key is used as the ``symbol`` value.
    """
    tagged = [
        books.withColumn("symbol", F.lit(symbol))
        for symbol, books in (by_symbol or {}).items()
    ]
    return reduce(DataFrame.unionByName, [*feeds, *tagged]).filter(~F.col("malformed"))


def normalize_timestamps(df: DataFrame, column: str) -> DataFrame:
    """Parse a column of ISO timestamps, with or without a time zone. Invalid values become null."""
    return df.withColumn(column, parse_iso(column))
