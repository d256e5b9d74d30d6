"""The documents, toxic words and email address in these tests are synthetic."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starmill.llm import queries
from starmill.sources.tables import create_local_dataframe
from starmill.storage.scratch import materialize
from tests.llm.corpus import LONG_TEXT, documents, generate_words
from tests.support import configured, rows


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def write_corpus(spark, corpus_dir, values, labels) -> str:
    docs = documents(spark, values).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    create_local_dataframe(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(8)
    texts = {
        i: " ".join(generate_words(rng, 80) + ["zorg", "quux"] * (i < 30))
        for i in range(150)
    }
    texts |= {
        200: texts[40].upper(),
        201: texts[41] + " more",
        202: "mail ann@site.example now",
    }
    texts |= {203: None, 204: "", 205: LONG_TEXT}
    labels = [(i, int(i < 30)) for i in range(150)]
    corpus_dir = write_corpus(
        spark, tmp_path, [*texts.items(), (50, texts[50])], labels
    )
    docs = queries.read_corpus_table(spark, corpus_dir, "documents")
    dropped_ids = {
        "toxicity": range(30),
        "exact_dedup": [40, 50, 203],
        "near_dedup": [201],
        "pii": [],
    }
    expected_ids = sorted([*texts, 50])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, materialize(
            stage(spark, docs, corpus_dir), name
        )
        for doc_id in dropped_ids[name]:
            expected_ids.remove(doc_id)
        assert (
            docs.dtypes == input_dtypes
            and sorted(row.doc_id for row in docs.collect()) == expected_ids
        )
    texts[202] = "mail <EMAIL> now"
    expected = [(i, texts[i], len(texts[i])) for i in expected_ids]
    assert sorted(rows(docs.select("doc_id", "text", "n_chars"))) == expected
    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
        .orderBy("start")
        .collect()
    )
    assert sorted(piece.doc_id for piece in pieces if not piece.start) == expected_ids
    token_ids = np.frombuffer(
        b"".join(piece.ids for piece in pieces if piece.doc_id == 202), "<u4"
    )
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path("word_bpe_49k.json"))
    assert token_ids.tolist() == [*tokenizer.encode(texts[202]).ids, 2]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))) == []
