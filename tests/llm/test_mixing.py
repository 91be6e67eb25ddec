"""Tests that source mixing reaches target sizes without exceeding per-source upsampling caps."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from depthline.llm import queries
from depthline.llm.mixing import (
    round_robin_weights,
    mix_sources,
    named_weights,
    plan_mix,
)
from tests.comparing import assert_same_rows
from tests.llm.building import collect_row_counts, run_corpus_sql, with_clashing_columns

SCHEMA = "doc_id long, text string, source string"


def make_sized_corpus(spark, **word_counts: int):
    rows = [
        (n, "w " * count, source)
        for n, (source, count) in enumerate(word_counts.items())
    ]
    return spark.createDataFrame(rows, SCHEMA)


def collect_targets(plan) -> dict:
    return dict(plan.select("source", "target").distinct().collect())


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Equal targets of 30 put a 27 over its cap. Redistributing gives b 43.5, whose excess of 7.5 goes to c.
    plan = plan_mix(make_sized_corpus(spark, a=1, b=12, c=77), round_robin_weights([1]))
    assert collect_targets(plan) == {"a": 3, "b": 36, "c": 51}
    assert set(collect_row_counts(plan.select("source", "copies"))) >= {
        ("a", 3),
        ("b", 3),
    }


def test_weights_cycle_in_code_point_order_with_null_last(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sources = ["", "B", "a", "src10", "src2", "￿", "😀", None]
    documents = spark.createDataFrame(
        [(1, "w " * 15, source) for source in sources], SCHEMA
    )
    plan = plan_mix(documents, round_robin_weights([1, 2, 3]))
    assert collect_targets(plan) == dict(zip(sources, [8, 16, 24, 8, 16, 24, 8, 16]))


def test_extra_copy_probability_equals_fractional_part_of_rate(spark):
    source = F.when(F.col("id") < 15_000, "large").otherwise("small")
    documents = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("w").alias("text"), source.alias("source")
    )
    weights = named_weights({"large": 2, "small": 3})
    plan = plan_mix(documents, weights)
    counts = collect_row_counts(plan.select("source", "copies"))
    assert set(counts) == {("large", 0), ("large", 1), ("small", 2), ("small", 3)}
    assert counts["large", 1] == pytest.approx(8000, rel=0.03)
    assert counts["small", 3] == pytest.approx(2000, rel=0.06)
    assert collect_row_counts(
        plan_mix(documents.repartition(3), weights)
    ) == collect_row_counts(plan)


def test_edge_case_rows_preserve_columns(spark):
    rows = [
        (1, None, None),
        (2, "", None),
        (None, "one\ttwo\x0bthree\xa0still", None),
        (3, "same", None),
        (3, "same", None),
        (4, " ", "wordless"),
        (5, "w " * 100_000, "unwanted"),
    ]
    documents = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    weights = named_weights({None: 1, "wordless": 1})
    mixed = mix_sources(documents, weights)
    assert mixed.columns == documents.columns
    assert collect_row_counts(mixed) == Counter(
        3 * [tuple(row) for row in documents.collect()[:5]]
    )
    sizes = plan_mix(documents, weights).select("size", "source_size")
    assert collect_row_counts(sizes) == Counter(
        [(0, 5), (0, 5), (3, 5), (1, 5), (1, 5), (0, 0), (100_000, 100_000)]
    )


def test_recorded_documents(spark, recorded_dir):
    plan = queries.source_mix(spark, recorded_dir)
    expected = run_corpus_sql(queries.SOURCE_TARGETS_SQL, recorded_dir)
    assert_same_rows(plan.select(*expected.column_names), expected)
    sampled_size, input_size = plan.agg(F.sum("taken"), F.sum("size")).first()
    assert sampled_size == pytest.approx(input_size, rel=0.1)
    assert "Python" not in plan._jdf.queryExecution().executedPlan().toString()


def test_empty_table(spark):
    assert (
        mix_sources(make_sized_corpus(spark), round_robin_weights([1, 2])).collect()
        == []
    )
