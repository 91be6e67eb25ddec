"""End-to-end tests covering every corpus pipeline stage. The toxic word is synthetic."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.building import generate_text, with_clashing_columns

PASSAGE = generate_text(999, 60)
TEXTS = {
    **{n: generate_text(n, 80) + (" zork" if n < 20 else "") for n in range(100)},
    100: generate_text(100, 80) + " zork",
    101: generate_text(50, 80),
    102: generate_text(51, 80) + " more",
    103: f"{generate_text(103, 80)}<{PASSAGE}>",
    104: f"{generate_text(104, 80)}[{PASSAGE}]",
    105: None,
    106: "",
    107: generate_text(107, 30_000),
    None: "no id",
}


def write_corpus(data_dir) -> str:
    documents = [
        {
            "doc_id": n,
            "text": text,
            "lang": None,
            "source": None,
            "n_chars": len(text or ""),
        }
        for n, text in [*TEXTS.items(), (60, TEXTS[60])]
    ]
    documents[107] |= {"source": "long", "lang": "en"}
    labels = {"doc_id": range(100), "toxic": [int(n < 20) for n in range(100)]}
    pq.write_table(pa.Table.from_pylist(documents), data_dir / "documents.parquet")
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    return str(data_dir)


def test_removes_toxic_and_duplicate_content_and_preserves_clean_text(
    spark, tmp_path, encode
):
    ids_by_doc = defaultdict(list)
    for chunk in (
        corpus_pipeline.run(spark, write_corpus(tmp_path)).orderBy("start").collect()
    ):
        ids_by_doc[chunk.doc_id, chunk.doc_number] += np.frombuffer(
            chunk.ids, "<u4"
        ).tolist()

    clean_texts = {n: TEXTS[n] for n in (*range(20, 100), 103, 104, 105, 106, None)}
    # The null source is so small that source mixing upsamples it 3x.
    for doc_id, text in clean_texts.items():
        copies = [
            ids
            for (packed_doc_id, _), ids in ids_by_doc.items()
            if packed_doc_id == doc_id
        ]
        assert copies == 3 * [[*encode((text or "").replace(PASSAGE, "")), 0]]
    assert {doc_id for doc_id, _ in ids_by_doc} - {107} == set(clean_texts)


def test_stages_accept_empty_input_and_preserve_schema(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    empty_df = with_clashing_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet").limit(0)
    )
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, empty_df, data_dir)
        assert result_df.collect() == []
        assert name == "packing" or result_df.dtypes == empty_df.dtypes
