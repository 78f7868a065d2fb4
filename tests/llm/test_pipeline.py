"""Test the corpus pipeline end to end and stage by stage."""

import pytest

import corpus_pipeline
from quotemill.llm.corpus import read_documents
from tests.llm.samples import (
    to_multiset,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)


def test_removes_only_duplicate_contaminated_and_low_quality_documents(spark, tmp_path):
    clean = [(n, generate_text(n, 100), "north", "web") for n in range(120)]
    low_quality = [
        (200 + n, generate_text(200 + n).replace(" ", "!! "), "north", "web")
        for n in range(40)
    ]
    duplicate_or_contaminated = [
        (300, generate_text(0, 100), "north", "web"),
        (301, generate_text(1, 100).capitalize(), "north", "web"),
        (302, f"{generate_text(302, 90)} {generate_text(999, 10)}", "north", "web"),
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=clean + low_quality + duplicate_or_contaminated,
        labels=[(row[0], int(row in clean)) for row in (clean + low_quality)[::2]],
        benchmark=[(1, generate_text(999, 30))],
    )
    assert to_multiset(corpus_pipeline.run(spark, data_dir)) == to_multiset(
        (*row, "web", 1) for row in clean
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_does_not_modify_edge_case_rows_or_extra_columns(
    spark, odd_corpus, name, stage
):
    docs_df = with_conflicting_columns(read_documents(spark, odd_corpus))
    result_df = stage(spark, docs_df, odd_corpus)
    if stage is corpus_pipeline.mix_sources:
        docs_df, result_df = docs_df.drop("epoch"), result_df.filter("epoch = 1").drop(
            "epoch", "mix_source"
        )
    assert result_df.dtypes == docs_df.dtypes
    input_rows, output_rows = (
        to_multiset(map(str, row) for row in df.collect())
        for df in (docs_df, result_df)
    )
    assert output_rows and output_rows <= input_rows


def test_empty_corpus_returns_empty_mix(spark, empty_corpus):
    mix_df = corpus_pipeline.run(spark, empty_corpus)
    assert (mix_df.columns[-2:], mix_df.count()) == (["mix_source", "epoch"], 0)
