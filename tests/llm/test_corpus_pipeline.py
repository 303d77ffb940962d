"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from haunts.llm import queries
from haunts.llm.tokenizer_files import tokenizer_path
from haunts.plans.scratch import materialize
from haunts.session import overridden
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_prose,
    with_conflicting_columns,
    write_documents,
)

FOOTER = "\nAll rights reserved by nobody at all"
TOXIC_IDS = range(0, 100, 4)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    texts = [
        generate_prose(n, 120)
        + " you stupid idiot" * (n in TOXIC_IDS)
        + FOOTER * (n < 4)
        for n in range(100)
    ]
    texts += [
        None,
        "too short",
        generate_prose(100, 99).replace(" ", " | "),
        generate_prose(99, 120) + " again",
    ]
    labels = pa.table(
        {"doc_id": range(90), "toxic": [int(n in TOXIC_IDS) for n in range(90)]}
    )
    pq.write_table(labels, folder / "labels.parquet")
    return write_documents(folder, texts)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, folder):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER))
    pieces = corpus_pipeline.run(spark, folder).collect()
    actual = {
        row.doc_id: tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1].tolist())
        for row in pieces
    }
    assert actual == {
        n: generate_prose(n, 120) + FOOTER * (n == 3)
        for n in range(100)
        if n not in TOXIC_IDS
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    documents = make_corpus(
        spark,
        dict(enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 30_000)], 1000))
        | {None: generate_prose(2, 60)},
    )
    documents = with_conflicting_columns(
        documents.union(documents),
        "kept",
        "score",
        "dropped",
        "row",
        "length",
        "component_id",
    )
    result = materialize(stage(spark, documents, folder))
    assert result.filter(f"doc_id = {1000 + len(EDGE_CASE_TEXTS)}").count() >= 2
    if name != "best_fit_packing":
        assert result.dtypes == documents.dtypes
        assert {row[2:] for row in result.collect()} == {("theirs",) * 7}
    assert stage(spark, documents.limit(0), folder).collect() == []


def test_limits_arrow_batch_size_for_long_texts(spark, folder):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts = spark.range(200, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "64m"}):
        corpus_pipeline.pack_sequences(
            spark, make_corpus(spark, {1: generate_prose(1, 60)}), folder
        )
        assert (
            max(
                row.size
                for row in texts.mapInArrow(get_batch_sizes, "size long").collect()
            )
            < 3 << 20
        )
