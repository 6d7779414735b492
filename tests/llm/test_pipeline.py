"""The stages together. The credential and the benchmark item are made up for the test."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from spendstrata.llm.byte_pairs import vocabulary_file
from spendstrata.llm.queries import PACKING_TOKENIZER
from spendstrata.llm.scratch import materialize
from tests.llm import made_up


def test_applies_every_stage_to_edge_case_rows(spark, odd_rows, tmp_path):
    benchmark_item = made_up.generate_prose(20, "item")
    rows = [
        *odd_rows,
        (50, f"{made_up.generate_prose(60, 'leaky')} {benchmark_item}", "en", "web"),
        (
            51,
            f"{made_up.generate_prose(60, 'careless')} password = Tr0ub4dor.and.3",
            "en",
            "web",
        ),
    ]
    data_dir = made_up.write_tables(tmp_path, rows, [benchmark_item])
    stage_outputs = {}
    df = input_df = made_up.make_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_df.dtypes
        df = materialize(stage(spark, df, data_dir))
        stage_outputs[name] = df.collect()

    filtered, deduped, decontaminated, redacted, packed = (
        {row.doc_id for row in output} for output in stage_outputs.values()
    )
    assert (
        {0, 1, 2, 3, 6} <= {row[0] for row in rows} - filtered <= {0, 1, 2, 3, 6, 9, 10}
    )
    assert filtered - deduped == {5, 8, odd_rows[9][0]} and len(
        stage_outputs["near_dedup"]
    ) == len(deduped)
    assert deduped - decontaminated == {50} and decontaminated == redacted == packed
    (redacted_row,) = (row for row in stage_outputs["secret_scan"] if row.doc_id == 51)
    assert redacted_row.text.endswith(
        "password = [REDACTED]"
    ) and redacted_row.n_chars == len(redacted_row.text)
    doc_pieces = sorted(
        (row.start, row.ids) for row in stage_outputs["packing"] if row.doc_id == 51
    )
    expected = (
        Tokenizer.from_file(vocabulary_file(PACKING_TOKENIZER))
        .encode(redacted_row.text)
        .ids
    )
    assert np.frombuffer(b"".join(ids for _, ids in doc_pieces), "<u4").tolist() == [
        *expected,
        2,
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, made_up.write_tables(tmp_path, [], ["a b c d e"])
        ).collect()
        == []
    )
