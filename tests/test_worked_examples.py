"""Hand-computed expected results for edge cases where a job and its reference SQL could share the same mistake."""

from datetime import date, datetime

from spendstrata.jobs import jobs
from spendstrata.operators import naming, profiles
from spendstrata.sources.small import create_small_df
from spendstrata.sources.tables import VALUE_FIELDS
from spendstrata.sources.workspace import Workspace
from tests import made_up

SMALL, MIDDLE, LARGE = ([spend] * 6 for spend in (10, 1_000, 100_000))


def compute_segment_sums(spark, members: list[tuple]):
    """Compute segment sums from ``(segment, channel_code, *spends)`` tuples, padding omitted spends with zeros."""
    rows = [
        (2, segment, channel, 1, *spends, *[0] * (6 - len(spends)))
        for segment, channel, *spends in members
    ]
    return profiles.segment_sums(
        create_small_df(spark, rows, f"k int, segment int, {VALUE_FIELDS}")
    )


def make_invoice_line(
    line_id: int, account_id: int, category: str, cents: int, timestamp: datetime
) -> tuple:
    return line_id, account_id, category, cents, timestamp, timestamp, None


def test_value_equal_to_iqr_fence_is_not_an_outlier(spark, tmp_path):
    # The quartiles are 100 and 120, so the IQR fences are 70 and 150.
    accounts = [
        (fresh, 1, 1, fresh, 5, 5, 5, 5, 5)
        for fresh in (69, 70, 100, 105, 110, 115, 120, 150, 151)
    ]
    outliers = jobs()["outlier_accounts"](
        spark, made_up.write_tables(tmp_path, {"account_spend": accounts})
    )
    assert sorted(outliers.collect()) == [
        (69, "fresh", 69, "low", 70, 1),
        (151, "fresh", 151, "high", 150, 1),
    ]


def test_means_and_percentages_are_rounded_half_to_even(spark):
    sums = compute_segment_sums(
        spark, [(0, 1, 1, 3), *[(0, 1)] * 3, (1, 1), *[(2, 1)] * 11]
    )
    means = (
        profiles.segment_means(sums).where("segment = 0 AND feature_no <= 2").collect()
    )
    assert [float(row.mean_spend) for row in means] == [0.2, 0.8]
    assert {row.segment: row.pct for row in profiles.segment_sizes(sums).collect()} == {
        0: 25.0,
        1: 6.2,
        2: 68.8,
    }


def test_segment_naming_handles_ties_unknown_channels_and_equal_rounded_means(spark):
    members = [(0, 1, 5, 5, 5), (0, 2, 5, 5, 5), (1, 9, 1, 0, 0, 2), (2, 2, 0, 9, 8)]
    sums = compute_segment_sums(spark, [*members, (3, 2, 7, 8), *[(3, 2, 7, 7)] * 29])
    predefined, fitted = (
        [
            row.segment_name
            for row in naming.characterize_segments(sums, is_fitted)
            .orderBy("segment")
            .collect()
        ]
        for is_fitted in (False, True)
    )
    assert predefined == [
        "Horeca Fresh/Milk Buyers",
        None,
        "Retail Grocery/Milk Buyers",
        "Retail Fresh/Milk Buyers",
    ]
    assert fitted == [
        predefined[0],
        "Horeca Fresh/Frozen Buyers",
        predefined[2],
        "Retail Milk/Fresh Buyers",
    ]


def test_revenue_uses_point_in_time_join_to_segment_history(spark, tmp_path):
    morning, noon, evening = (datetime(2024, 1, 5, hour) for hour in (8, 12, 20))
    february = datetime(2024, 2, 5, 23)
    changes = [(1, noon, False, LARGE), (2, noon, False, MIDDLE)]
    changes += [(3, evening, True, [None] * 6), (4, february, False, LARGE)]
    timestamps = [
        morning,
        noon,
        evening,
        datetime(2024, 2, 5, 1),
        february,
        datetime(2024, 2, 9),
    ]
    sales = [
        make_invoice_line(n, 1, "Milk", 10**n, ts) for n, ts in enumerate(timestamps)
    ]
    tables = {
        "account_spend": [(1, 1, 1, *SMALL), (2, 1, 1, *LARGE)],
        "segment_prototypes": [
            (3, segment, *spends)
            for segment, spends in enumerate((SMALL, MIDDLE, LARGE))
        ],
        "spend_restatements": [
            (n, 1, ts, february, closed, 1, 1, *spends)
            for n, ts, closed, spends in changes
        ],
        "invoice_lines": [*sales, make_invoice_line(9, 3, "Milk", 7, noon)],
    }
    revenue = jobs()["revenue_by_segment_history"](
        spark, made_up.write_tables(tmp_path, tables), tmp_path
    )
    assert sorted(revenue.collect()) == [
        (date(2024, 1, 1), "active", 0, 1, 1, 1),
        (date(2024, 1, 1), "active", 1, 1, 1, 10),
        (date(2024, 1, 1), "closed", -1, 1, 1, 100),
        (date(2024, 1, 1), "unknown", -1, 1, 1, 7),
        (date(2024, 2, 1), "active", 2, 2, 1, 110_000),
        (date(2024, 2, 1), "closed", -1, 1, 1, 1_000),
    ]
    periods = (
        Workspace(spark, tmp_path)
        .read("segment_history")
        .where("account_id = 1")
        .orderBy("valid_from")
        .collect()
    )
    assert [row[1:3] for row in periods] == [
        (None, noon),
        (noon, evening),
        (evening, february),
        (february, None),
    ]


def test_bundle_lift_deduplicates_order_categories_and_excludes_credit_notes(
    spark, tmp_path
):
    items = [
        (1, "Fresh", 5),
        (1, "fresh ", 5),
        (1, "Milk", 5),
        (2, "Fresh", 5),
        (2, "Milk", -5),
        (3, "Grocery", 5),
    ]
    lines = [
        make_invoice_line(n, 1, category, cents, datetime(2024, 3, day, n))
        for n, (day, category, cents) in enumerate(items)
    ]
    tables = {"invoice_lines": lines * 2, "account_segments": [(1, 0, None, None)]}
    result = jobs()["segment_bundle_lift"](
        spark, made_up.write_tables(tmp_path, tables)
    )
    pairs = {row[2:4]: row[4:] for row in result.collect()}
    assert len(pairs) == 15
    assert pairs["fresh", "milk"] == (3, 2, 1, 1, 1, 1.5)
    assert pairs["fresh", "grocery"] == (3, 2, 1, 0, 0, 0.0)
    assert pairs["fresh", "frozen"] == (3, 2, 0, 0, 0, None)
