"""Tests for job side outputs, input validation and rerun behaviour."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spendstrata.errors import DataError, MissingOutputError
from spendstrata.jobs import jobs
from spendstrata.operators.scaling import require_standardized
from spendstrata.operators.validation import require_same_accounts
from spendstrata.plans.feeds.invoices import annual_spend_from_invoices
from spendstrata.plans.feeds.restatements import (
    load_current_labels,
    merge_spend_restatements,
    relabel_restated_accounts,
)
from spendstrata.plans.inputs import load_scaled_accounts, valid_accounts
from spendstrata.plans.intake.loading import ingest_spend_files, validate_spend_table
from spendstrata.sources import exports
from spendstrata.sources.workspace import Workspace
from spendstrata.statements import load_sql_statements, with_shared_views
from tests import made_up
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "name",
    [
        "snapshot_raw_spend",
        "ingest_spend_files",
        "prepare_scaled_features",
        "prepare_csv_by_header",
        "annual_spend_from_invoices",
        "revenue_by_segment_history",
        "merge_spend_restatements",
        "relabel_restated_accounts",
    ],
)
def test_rerun_into_same_directory_is_idempotent(spark, odd_dir, tmp_path, name):
    jobs()[name](spark, odd_dir, tmp_path)
    assert_same_rows(
        jobs()[name](spark, odd_dir, tmp_path),
        run_sql(load_sql_statements()[name], odd_dir),
    )


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (
            validate_spend_table,
            "valid_accounts",
            "SELECT * EXCLUDE (spends) FROM valid",
        ),
        (
            validate_spend_table,
            "rejected_accounts",
            "SELECT * FROM account_spend ANTI JOIN valid USING (account_id)",
        ),
        (
            ingest_spend_files,
            "rejected_lines",
            """SELECT file_name, line_no, raw_line, outcome AS reason
               FROM judged_lines JOIN spend_file_lines USING (file_name, line_no) WHERE outcome <> 'accepted'""",
        ),
        (
            annual_spend_from_invoices,
            "unusable_invoice_lines",
            "SELECT DISTINCT * FROM invoice_lines ANTI JOIN usable_lines USING (line_id)",
        ),
        (
            merge_spend_restatements,
            "unusable_restatements",
            "SELECT DISTINCT * FROM spend_restatements ANTI JOIN usable_changes USING (restatement_id)",
        ),
        (
            relabel_restated_accounts,
            "account_labels",
            """SELECT account_id, segment
               FROM (SELECT account_id, spends FROM valid ANTI JOIN latest_changes USING (account_id)
                     UNION ALL SELECT account_id, spends FROM latest_changes WHERE NOT is_closed)
               JOIN nearest_basket USING (spends)""",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", None) or value.split()[0],
)
def test_side_outputs_contain_expected_rows(
    spark, odd_dir, tmp_path, job, table, expected
):
    job(spark, odd_dir, tmp_path)
    expected_rows = run_sql(with_shared_views(expected), odd_dir)
    workspace = Workspace(spark, tmp_path)
    saved_df = (
        load_current_labels(workspace)
        if table == "account_labels"
        else workspace.read(table)
    )
    assert_same_rows(saved_df.select(expected_rows.column_names), expected_rows)


def test_late_arriving_restatement_does_not_overwrite_newer_one(
    spark, odd_dir, tmp_path
):
    tables = made_up.make_edge_case_tables()
    newest_first = sorted(
        tables["spend_restatements"], key=lambda row: row[2], reverse=True
    )
    for feed_index, changes in enumerate((newest_first[:80], newest_first[80:])):
        data_dir = made_up.write_tables(
            tmp_path / f"feed{feed_index}", tables | {"spend_restatements": changes}
        )
        merged_df = merge_spend_restatements(spark, data_dir, tmp_path / "out")
    assert_same_rows(
        merged_df, run_sql(load_sql_statements()["merge_spend_restatements"], odd_dir)
    )


def test_validation_fails_on_schema_mismatch_and_on_invalid_rows_in_strict_mode(
    spark, odd_dir, tmp_path
):
    with pytest.raises(DataError, match="6 rows were rejected"):
        validate_spend_table(spark, odd_dir, strict=True)
    zero_spend_dir = made_up.write_tables(
        tmp_path / "zeros", {"account_spend": made_up.make_account_rows([[0] * 6])}
    )
    assert (
        validate_spend_table(spark, zero_spend_dir, strict=True).first().status
        == "warning"
    )

    table = pq.read_table(f"{odd_dir}/account_spend.parquet")
    pq.write_table(
        table.select(table.column_names[::-1]), tmp_path / "account_spend.parquet"
    )
    with pytest.raises(DataError, match="Expected the columns"):
        validate_spend_table(spark, tmp_path)


def test_read_snapshot_rejects_swapped_columns(spark, tmp_path):
    (tmp_path / "snapshot.csv").write_text("milk,fresh\n1,2\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        exports.read_snapshot(spark, str(tmp_path), "fresh int, milk int").collect()


def test_detects_mismatched_accounts_and_unstandardized_features(spark, odd_dir):
    accounts_df = valid_accounts(spark, odd_dir)
    scaled_df = load_scaled_accounts(spark, odd_dir)
    with pytest.raises(DataError, match="404 is only in the features"):
        require_same_accounts(
            accounts_df,
            scaled_df.replace(14, 404, "account_id"),
            ("accounts", "features"),
        )
    for invalid_df in (
        accounts_df,
        scaled_df.selectExpr(
            "* EXCEPT (milk)", "if(account_id = 1, double('nan'), milk) AS milk"
        ),
    ):
        with pytest.raises(DataError, match="not finite and standardized"):
            require_standardized(invalid_df)


def test_failed_write_preserves_last_complete_version(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)
    with pytest.raises(MissingOutputError):
        workspace.read("numbers")
    first_version_path = workspace.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        workspace.write(
            "numbers", spark.range(5).where("id < 4 OR raise_error('stopped') IS NULL")
        )
    assert Workspace(spark, tmp_path).read("numbers").count() == 3
    assert workspace.save("numbers", spark.range(7)).count() == 7
    assert Path(first_version_path, "_SUCCESS").exists()


def test_failed_stage_reruns_even_with_previously_completed_inputs(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)
    assert [
        workspace.run_stage("stage", lambda: "a", lambda _: None) for _ in range(2)
    ] == [True, False]
    with pytest.raises(ZeroDivisionError):
        workspace.run_stage("stage", lambda: "b", lambda _: 1 / 0)
    assert workspace.run_stage("stage", lambda: "a", lambda _: None)


def test_skipped_stage_pins_its_original_output_version(spark, tmp_path):
    def run_stage() -> Workspace:
        workspace = Workspace(spark, tmp_path)
        workspace.run_stage(
            "stage",
            lambda: "a",
            lambda stage: stage.write_document("note", "text", "by the stage"),
        )
        return workspace

    run_stage()
    Workspace(spark, tmp_path).write_document("note", "text", "by another job")
    assert run_stage().read_document("note", "text") == "by the stage"
    assert Workspace(spark, tmp_path).read_document("note", "text") == "by another job"
