"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All but the
last preserve the document schema. Run with ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthline.llm.minhash import MinHash, drop_near_duplicates
from depthline.llm.mixing import mix_sources
from depthline.llm.packing import pack_documents
from depthline.llm.queries import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    tokenizer_path,
    toxicity_model,
)
from depthline.llm.repeats import SuffixSearch, remove_repeats
from depthline.llm.tables import read_table
from depthline.llm.toxicity import drop_toxic
from depthline.session import build_session, make_scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with MinHash, using five-word shingles and 80% similarity."""
    return drop_near_duplicates(docs, MinHash(words=5, percent=80))


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and drop documents left empty."""
    deduplicated = remove_repeats(docs, SuffixSearch(length=200))
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return their token IDs as segments of 1,024-token sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_duplicates),
    ("suffix_dedup", without_repeats),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus, materializing each result in the shared scratch directory."""
    scratch_dir = make_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
