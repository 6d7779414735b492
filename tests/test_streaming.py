"""Check that streaming results match a single batch over all rows, regardless of arrival order or restarts."""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from spendstrata.jobs import jobs
from spendstrata.sources import incremental
from spendstrata.sources.exports import EXPORT_HEADER
from spendstrata.sources.incremental import BatchTable, KeyedTable, SeenKeys
from spendstrata.sources.small import create_small_df
from spendstrata.sources.workspace import Workspace
from spendstrata.statements import load_sql_statements, with_shared_views
from spendstrata.streaming import exports, invoices, restatements
from tests import brute_force, made_up
from tests.brute_force import SPEND_COLUMNS
from tests.compare import assert_same_rows, run_sql, to_pandas

# Job name -> (source feed, last table written in each micro-batch).
STREAMS = {
    "stream_account_year_segments": ("invoice_lines", "account_years/changes"),
    "stream_invoice_quality": ("invoice_lines", "daily_invoice_quality"),
    "stream_weekly_segment_spend": ("invoice_lines", "weekly_segment_spend"),
    "stream_current_segments": ("spend_restatements", "current_segment_totals"),
    "stream_feature_drift": ("spend_restatements", "monthly_feature_drift"),
}


def make_incremental_feed(
    source_dir: str, feed: str, target_dir: Path
) -> Callable[[], None]:
    """Copy the static tables and return a function that appends a random third of ``feed`` on each call."""
    (target_dir / f"{feed}.parquet").mkdir(parents=True)
    for name in ("account_spend", "account_segments", "segment_prototypes"):
        pq.write_table(
            pq.read_table(f"{source_dir}/{name}.parquet"),
            target_dir / f"{name}.parquet",
        )
    rows = pq.read_table(f"{source_dir}/{feed}.parquet")
    chunks = enumerate(
        np.array_split(np.random.default_rng(6).permutation(len(rows)), 3)
    )

    def write_next_chunk() -> None:
        chunk_id, indices = next(chunks)
        pq.write_table(
            rows.take(indices),
            target_dir / f"{feed}.parquet" / f"part-{chunk_id}.parquet",
        )

    return write_next_chunk


def run_with_failure_and_restart(
    run: Callable[[], DataFrame], write_next_chunk: Callable[[], None], last_table: str
) -> DataFrame:
    """Fail the second micro-batch after all its writes, then restart so it is replayed before the third."""
    original_write = BatchTable.write

    def write_then_fail(table: BatchTable, rows: DataFrame, batch_id: int) -> DataFrame:
        written_df = original_write(table, rows, batch_id)
        if (table.name, batch_id) == (last_table, 1):
            raise InterruptedError
        return written_df

    write_next_chunk()
    write_next_chunk()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(BatchTable, "write", write_then_fail)
        run()
    write_next_chunk()
    return run()


@pytest.mark.parametrize("name", STREAMS)
def test_restarted_stream_has_no_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, name
):
    feed, last_table = STREAMS[name]
    write_next_chunk = make_incremental_feed(odd_dir, feed, tmp_path / "in")
    run = partial(
        jobs()[name], spark, tmp_path / "in", tmp_path / "out", files_per_batch=1
    )
    assert_same_rows(
        run_with_failure_and_restart(run, write_next_chunk, last_table),
        run_sql(load_sql_statements()[name], odd_dir),
    )


def test_late_invoice_lines_are_written_to_a_separate_table(spark, odd_dir, tmp_path):
    invoices.stream_weekly_segment_spend(spark, odd_dir, tmp_path)
    late_df = BatchTable(
        Workspace(spark, tmp_path), "late_invoice_lines", invoices.BOOKED_SCHEMA
    ).read_all()
    late_query = "SELECT line_id FROM usable_lines WHERE booked_at > invoiced_at + INTERVAL 168 HOURS"
    assert_same_rows(
        late_df.select("line_id"), run_sql(with_shared_views(late_query), odd_dir)
    )


def test_restatements_are_scored_or_quarantined_exactly_once_across_runs(
    spark, odd_dir, tmp_path
):
    write_next_chunk = make_incremental_feed(
        odd_dir, "spend_restatements", tmp_path / "in"
    )
    for _ in range(3):
        write_next_chunk()
        result = restatements.stream_score_restatements(
            spark, tmp_path / "in", tmp_path / "out"
        )
    assert_same_rows(
        result, run_sql(load_sql_statements()["stream_score_restatements"], odd_dir)
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantined_restatements")
    reasons = quarantined_df.select(
        "restatement_id", "missing_columns", "negative_columns"
    ).collect()
    assert sorted(reasons) == [(905, "", "fresh"), (906, "channel_code", "")]


def test_centroid_updates_apply_each_record_once_and_approximate_batch_fit(
    spark, small_dir, tmp_path
):
    write_next_chunk = make_incremental_feed(
        small_dir, "spend_restatements", tmp_path / "in"
    )
    run = partial(
        restatements.stream_update_centres,
        spark,
        tmp_path / "in",
        tmp_path / "out",
        files_per_batch=1,
    )
    result = run_with_failure_and_restart(run, write_next_chunk, "learned_centres")
    records = run_sql(
        with_shared_views("SELECT * FROM usable_changes WHERE NOT is_closed"), small_dir
    ).to_pandas()
    prototypes = (
        brute_force.read(small_dir, "segment_prototypes")
        .query("k == 3")
        .sort_values("segment")
    )
    x = brute_force.scaled(small_dir, records)
    stream_fit = to_pandas(result, "segment")
    batch_fit, _ = brute_force.run_lloyd(x, brute_force.scaled(small_dir, prototypes))
    assert stream_fit.n_records.sum() == len(x)
    assert stream_fit.n_records.to_numpy() @ stream_fit[
        SPEND_COLUMNS
    ].to_numpy() == pytest.approx(x.sum(axis=0))
    assert brute_force.compute_inertia(
        x, stream_fit[SPEND_COLUMNS].to_numpy()
    ) <= 1.05 * brute_force.compute_inertia(x, batch_fit)


def test_centroid_updates_approximate_batch_fit_on_sorted_input(
    spark, medium_dir, tmp_path
):
    make_incremental_feed(medium_dir, "spend_restatements", tmp_path)
    feed = pq.read_table(f"{medium_dir}/spend_restatements.parquet").sort_by("grocery")
    for chunk_id, indices in enumerate(np.array_split(np.arange(len(feed)), 4)):
        pq.write_table(
            feed.take(indices),
            tmp_path / "spend_restatements.parquet" / f"part-{chunk_id}.parquet",
        )
    stream_fit = to_pandas(
        restatements.stream_update_centres(spark, tmp_path, files_per_batch=1),
        "segment",
    )
    records = run_sql(
        with_shared_views("SELECT * FROM usable_changes WHERE NOT is_closed"),
        medium_dir,
    ).to_pandas()
    x = brute_force.scaled(medium_dir, records)
    prototypes = brute_force.read(medium_dir, "segment_prototypes")
    batch_fit, _ = brute_force.run_lloyd(
        x, brute_force.scaled(medium_dir, prototypes.query("k == 3"))
    )
    assert brute_force.compute_inertia(
        x, stream_fit[SPEND_COLUMNS].to_numpy()
    ) <= 1.01 * brute_force.compute_inertia(x, batch_fit)


def test_landing_files_are_ingested_exactly_once(spark, odd_dir, tmp_path):
    files = made_up.make_export_files()
    landing_dir = tmp_path / "landing"
    chunks = iter(
        [["plain.csv"], ["fields.csv"], files.keys() - {"plain.csv", "fields.csv"}]
    )
    landing_dir.mkdir()

    def write_next_chunk() -> None:
        for name in next(chunks):
            (landing_dir / name).write_bytes(
                "".join(f"{line}\n" for line in files[name]).encode()
            )

    def run() -> DataFrame:
        files_per_batch = len(list(landing_dir.iterdir())) - 1
        return exports.ingest_new_exports(
            spark, str(landing_dir), tmp_path / "out", files_per_batch=files_per_batch
        )

    totals = to_pandas(
        run_with_failure_and_restart(run, write_next_chunk, "landed_totals"),
        "channel_code",
        "region_code",
    )
    expected = run_sql(
        with_shared_views(
            "SELECT * FROM judged_lines WHERE file_name <> 'starts_late.csv'"
        ),
        odd_dir,
    )
    lines = expected.to_pandas()
    workspace = Workspace(spark, tmp_path / "out")
    accepted = lines[lines.outcome == "accepted"].groupby(
        ["channel_code", "region_code"]
    )
    assert (
        totals[SPEND_COLUMNS].to_numpy().tolist()
        == accepted[SPEND_COLUMNS].sum().to_numpy().tolist()
    )
    assert totals.n_rows.tolist() == accepted.size().tolist()
    assert totals.n_files.tolist() == accepted.file_name.nunique().tolist()

    tables = {
        "landed_spend": exports.ACCEPTED_SCHEMA,
        "landed_rejects": exports.REJECTED_SCHEMA,
    }
    rows = [
        row.asDict()
        for table in tables.items()
        for row in BatchTable(workspace, *table).read_all().collect()
    ]
    outcomes = [
        (Path(row["file_name"]).name, row["line_no"], row.get("reason", "accepted"))
        for row in rows
    ]
    assert sorted(outcomes) == sorted(
        zip(lines.file_name, lines.line_no, lines.outcome)
    )


def test_part_files_count_as_one_file_only_in_a_subdirectory(spark, tmp_path):
    (tmp_path / "landing" / "large").mkdir(parents=True)
    for name in (
        "part-north.csv",
        "part-south.csv",
        "large/part-0.csv",
        "large/part-1.csv",
    ):
        (tmp_path / "landing" / name).write_text(
            f"{EXPORT_HEADER}\n1,3,10,20,30,40,50,60\n"
        )
    totals = exports.ingest_new_exports(spark, f"{tmp_path}/landing", files_per_batch=3)
    assert totals.collect() == [(1, 3, 4, 3, 40, 80, 120, 160, 200, 240)]


def test_keyed_table_reads_are_consistent_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "CHANGES_PER_SNAPSHOT", 3)
    workspace = Workspace(spark, tmp_path)
    schema = "key int, value int"
    table = KeyedTable(workspace, "table", schema, ["key"])
    states = [{1: 10, 2: 20}]
    table.start_with(create_small_df(spark, states[0].items(), schema))
    for batch_id, changes in enumerate([{1: 11}, {1: 12, 3: 30}, {}, {2: 21}, {3: 31}]):
        table.upsert(create_small_df(spark, changes.items(), schema), batch_id)
        states.append(states[-1] | changes)
    assert len(workspace.versions("table/snapshots")) == 2
    assert [sorted(table.read(before).collect()) for before in range(6)] == [
        sorted(state.items()) for state in states
    ]


def test_small_batch_accesses_only_relevant_partitions_after_twenty_batches(
    spark, tmp_path
):
    workspace = Workspace(spark, tmp_path)
    table = KeyedTable(workspace, "table", "key bigint, value bigint", ["key"])
    seen_keys = SeenKeys(workspace, "seen", "key", "day")
    table.start_with(spark.range(1000).selectExpr("id AS key", "0L AS value"))

    def make_weekly_df(*weeks: int) -> DataFrame:
        rows = [(week, date(2024, 1, 1) + timedelta(weeks=week)) for week in weeks]
        return create_small_df(spark, rows, "key bigint, day date")

    for batch_id in range(20):
        table.upsert(
            create_small_df(spark, [(7, batch_id)], "key bigint, value bigint"),
            batch_id,
        )
        with seen_keys.unseen(make_weekly_df(batch_id), batch_id):
            pass

    initial, compacted = (
        list(Path(path).glob("part=*"))
        for path in workspace.versions("table/snapshots").values()
    )
    assert (len(initial), len(compacted)) == (8, 1)
    for key, value in ((7, 19), (500, 0)):
        result = table.look_up(create_small_df(spark, [(key,)], "key bigint"))
        assert (
            result.collect() == [(key, value)]
            and sum("/snapshots/" in name for name in result.inputFiles()) == 1
        )
    assert len(seen_keys.seen_before(make_weekly_df(3, 20), 20).inputFiles()) == 1
    with seen_keys.unseen(make_weekly_df(3, 20, 20), 20) as unseen_df:
        assert [row.key for row in unseen_df.collect()] == [20]
