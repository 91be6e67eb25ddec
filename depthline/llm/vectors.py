"""Embedding validation and normalization for cosine similarity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def validate_vectors(embeddings: DataFrame, *extra_cols: str) -> tuple[DataFrame, int]:
    """Return a DataFrame of ``vec_id``, ``vector`` and ``extra_cols``, and the vector dimension.

    ``vector`` is null where cosine similarity is undefined: the ``embedding`` is null, empty or
    all zeros, has a null or non-finite component, or does not have the most common length (ties
    go to the longer length).
    """
    is_valid = F.forall("embedding", lambda x: F.abs(x) < float("inf")) & F.exists(
        "embedding", lambda x: x != 0
    )
    length_counts = (
        embeddings.filter(is_valid).groupBy(F.size("embedding").alias("length")).count()
    )
    dimensions = (
        length_counts.agg(F.max(F.struct("count", "length"))["length"]).first()[0] or 1
    )
    vector = F.when(is_valid & (F.size("embedding") == dimensions), F.col("embedding"))
    return (
        embeddings.select(
            F.col("vec_id").cast("long"), vector.alias("vector"), *extra_cols
        ),
        dimensions,
    )


def to_scaled_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(float).reshape(-1, dimensions)
    _, exponent = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponent)


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt((matrix * matrix).sum(axis=1))


def directions(matrix: np.ndarray) -> np.ndarray:
    """Normalize each row to unit length, leaving zero rows unchanged."""
    return matrix / np.maximum(row_norms(matrix), np.finfo(float).tiny)[:, None]


def random_rotation(size: int, seed: int) -> np.ndarray:
    """Sample an orthogonal matrix uniformly at random."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))
