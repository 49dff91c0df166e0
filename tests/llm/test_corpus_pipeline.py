"""Test the pipeline on a corpus with known defects. The texts and credential are synthetic."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cupel.llm import queries
from cupel.llm.__main__ import main
from cupel.llm.vocabulary import resolve_tokenizer_path
from cupel.queries.inputs import read
from cupel.workspace import materialize
from tests.llm import corpora
from tests.llm.corpora import prose


def test_each_stage_removes_only_its_target_defects(spark, tmp_path):
    rng = random.Random(19)
    clean_texts = [prose(rng, 120) for _ in range(40)]
    benchmark_text = prose(rng, 30)
    rows = [
        *enumerate(clean_texts),
        (None, prose(rng, 90)),
        (60, f"{prose(rng, 90)} token=x9Kq2Lm7Tz"),
    ]
    low_quality_rows = [
        (i, prose(rng, 120).replace(" ", "### ")) for i in range(100, 130)
    ]
    bad_rows_by_stage = {
        "quality_classifier": [*low_quality_rows, (130, None), (131, "")],
        "jaccard_join": [
            rows[0],
            (200, clean_texts[1]),
            (201, clean_texts[2] + " and more"),
        ],
        "benchmark_decontamination": [(300, f"{prose(rng, 90)} {benchmark_text}")],
        "secret_scan": [],
    }
    labels = [(i, 1, 0) for i in range(30)] + [(i, 0, 0) for i in range(100, 125)]
    tables = {
        "documents": sum(bad_rows_by_stage.values(), rows),
        "labels": labels,
        "benchmark": [(1, benchmark_text)],
    }
    data_dir = corpora.write_tables(tmp_path, **tables)

    docs_df = input_df = corpora.with_conflicting_columns(
        read(spark, data_dir, "documents")
    )
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        del bad_rows_by_stage[name]
        assert docs_df.dtypes == input_df.dtypes
        expected_ids = [row[:1] for row in rows + sum(bad_rows_by_stage.values(), [])]
        assert corpora.sort_rows(docs_df.select("doc_id")) == corpora.sort_rows(
            expected_ids
        ), name
    assert docs_df.filter("n_chars = length(text)").count() == len(rows)

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    encoded = encode(spark, docs_df, data_dir).collect()
    texts = {
        row.doc_id: tokenizer.decode(np.frombuffer(row.token_ids, "<u4"))
        for row in encoded
    }
    assert texts == {
        doc_id: text.replace("x9Kq2Lm7Tz", "[REDACTED]") for doc_id, text in rows
    }


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.lm_scores,
        queries.secret_scan,
        queries.benchmark_leaks,
    ],
)
def test_empty_tables_return_empty_result(spark, tmp_path, query):
    data_dir = corpora.write_tables(tmp_path, documents=[], labels=[], benchmark=[])
    assert query(spark, data_dir).collect() == []


def test_cli_writes_report(spark, tmp_path):
    data_dir = corpora.write_tables(tmp_path, documents=[(7, "two words")])
    main(["token_counts", "--data", data_dir, "--output", f"{data_dir}/counts"], spark)
    assert corpora.sort_rows(spark.read.parquet(f"{data_dir}/counts")) == [
        (7, 9, 2, False)
    ]
