"""Tests that revenue is attributed to segment history in partitions of bounded size."""

import re

from spendstrata.operators import history
from spendstrata.plans.feeds.invoices import revenue_by_segment_history
from spendstrata.sources.tables import read_table
from tests.compare import assert_same_rows


def test_shuffle_partitions_scale_with_line_count_without_changing_revenue(
    spark, small_dir, monkeypatch, capsys
):
    expected = revenue_by_segment_history(spark, small_dir)
    monthly_revenue = history.monthly_revenue
    n_partitions = spark.sparkContext.defaultParallelism + 12

    def monthly_revenue_with_explain(*args):
        revenue = monthly_revenue(*args)
        revenue.explain()
        return revenue

    monkeypatch.setattr(
        history,
        "ROWS_PER_PART",
        read_table(spark, small_dir, "invoice_lines").count() // n_partitions,
    )
    monkeypatch.setattr(history, "monthly_revenue", monthly_revenue_with_explain)
    assert_same_rows(revenue_by_segment_history(spark, small_dir), expected)
    shuffles = re.findall(
        r"hashpartitioning\((?:line|account)_id.*, (\d+)\)", capsys.readouterr().out
    )
    assert len(shuffles) == 3 and all(
        int(n_tasks) >= n_partitions for n_tasks in shuffles
    )
