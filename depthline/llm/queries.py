"""Corpus queries with production settings, each taking a SparkSession and a data directory.

The SQL constant preceding a query is a DuckDB reference implementation for the part of its result
that SQL can express. It is not designed to scale.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depthline.llm import (
    language,
    minhash,
    mixing,
    packing,
    repeats,
    toxicity,
    url_filter,
)
from depthline.llm.embedding_dedup import BinaryCodes, find_embedding_duplicates
from depthline.llm.neighbours import find_nearest_neighbours
from depthline.llm.tables import read_table
from depthline.llm.token_counts import count_tokens

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = mixing.round_robin_weights((1, 2, 3))
URL_RULES = (
    url_filter.UrlRule("allow", "org"),
    url_filter.UrlRule("block", "example.org", "/es/"),
    url_filter.UrlRule("block", "example.org", "/en/1"),
    url_filter.UrlRule("allow", "com", "/fr/"),
    url_filter.UrlRule("block", "com", "/de/"),
)


def tokenizer_path(directory: str | None = None) -> str:
    """Return the production tokenizer's path in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the labels in ``data_dir``, holding out one third of them."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(1, of=3))
    return toxicity.fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents sharing at least 80% of their two-word shingles; keep one per cluster."""
    documents = read_table(spark, data_dir, "documents")
    return minhash.find_near_duplicates(documents, minhash.MinHash(words=2, percent=80))


FITTING_URL_RULES_SQL = """
WITH rules(host, path) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'),
           ('com', '/fr/'), ('com', '/de/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path,
       (SELECT arg_max(r.host || r.path, length(r.host || r.path)) FROM rules r
        WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)) AS rule
FROM parts p
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to the URL classifier."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = url_filter.fit_url_model(url_filter.label_by_host_words(pages))
    classified = url_filter.classify_urls(pages, URL_RULES, model)
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than 512 tokens."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(tokenizer_dir)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER filled - source_size))
           / (sum(weight) OVER () - (sum(weight) OVER filled - weight)) AS level
    FROM sources
    WINDOW filled AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
       least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    n_words = F.col("size") * F.col("copies")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_words.alias("taken"), "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing all repeated 200-byte substrings."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return repeats.mark_repeats(documents, repeats.SuffixSearch(length=200)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, and flag whether its label was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(documents, toxicity_model(spark, data_dir)).select(
        "doc_id",
        _in_fold(1, of=3).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


EXACT_NEIGHBOURS_SQL = """
SELECT q.vec_id AS query_id, c.vec_id,
       list_cosine_similarity(q.embedding::DOUBLE[], c.embedding::DOUBLE[]) AS score
FROM embeddings q JOIN embeddings c ON q.vec_id <> c.vec_id
WHERE q.vec_id % 50 = 0
QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY score DESC, c.vec_id) <= 5
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50."""
    return find_nearest_neighbours(
        read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = language.fit_language_model(documents.filter(~held_out))
    predictions = language.identify_languages(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors with a cosine similarity of at least 0.9; keep one per cluster."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), BinaryCodes(0.9)
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences, and return each chunk with its checksum."""
    documents = read_table(spark, data_dir, "documents")
    return packing.pack_documents(documents, tokenizer_path(tokenizer_dir)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``crc32(doc_id) % of`` equals ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
