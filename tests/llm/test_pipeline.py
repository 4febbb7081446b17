"""End-to-end corpus pipeline tests. The toxic term, name and email address are fictitious."""

import random

import pytest

import corpus_pipeline
from callrank.frames import scratch_table, create_local_table
from tests.llm import made_up

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {i: made_up.random_text(rng, 80) for i in range(100)}
    texts |= {
        i: f"{made_up.random_text(rng, 40)} crudwhelp, crudwhelp"
        for i in range(100, 120)
    }
    texts |= {
        200: texts[0],
        201: f"{texts[1]} more",
        202: "to Quixley a@example.com",
        203: None,
    }
    rows = [(i, text, None, None, text and len(text)) for i, text in texts.items()]
    rows += [rows[2], (None, "no id", None, None, None)]
    made_up.table(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = create_local_table(
        spark, [(i, int(i >= 100)) for i in range(115)], "doc_id long, toxic int"
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_transforms_rows_and_preserves_schema(spark, corpus):
    docs, ids_by_stage = spark.read.parquet(f"{corpus}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = scratch_table(stage(spark, docs, corpus))
        assert result.dtypes == docs.dtypes
        docs = result
        ids_by_stage.append(
            sorted(row.doc_id for row in docs.fillna(-1, "doc_id").collect())
        )
    assert ids_by_stage[0] == sorted([2, *range(-1, 100), *range(200, 204)])
    assert ids_by_stage[1] == ids_by_stage[2] == [*range(-1, 100), 202, 203]
    redacted = docs.filter("doc_id > 200").sort("doc_id").select("text", "n_chars")
    assert redacted.collect() == [("to [REMOVED] [EMAIL]", 20), (None, None)]


def test_run_packs_filtered_and_redacted_documents(spark, corpus, library_tokenizer):
    lengths = dict(
        corpus_pipeline.run(spark, corpus).select("doc_id", "length").collect()
    )
    assert lengths.keys() == {None, *range(100), 202, 203}
    assert lengths[202] == len(library_tokenizer.encode("to [REMOVED] [EMAIL]").ids) + 1


def test_every_stage_handles_empty_input(spark, corpus):
    docs = made_up.table(spark, [], DOCUMENT_SCHEMA)
    assert all(
        stage(spark, docs, corpus).count() == 0 for _, stage in corpus_pipeline.STAGES
    )
