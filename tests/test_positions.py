"""Tests for row numbering with a numeric leading sort key."""

from spendstrata.operators.ordering import with_position


def test_leading_sort_key_preserves_positions_and_columns_even_with_ties(spark):
    df = spark.range(3000).selectExpr("id % 3 AS k", "id * 7919 % 500 AS score", "id")
    keyed_df = df.selectExpr("*", "k * 1000 + score div 10 AS lead")
    ranked_df = with_position(keyed_df, ["k"], ["score", "id"], "lead")
    expected = [(*row, i % 1000) for i, row in enumerate(sorted(df.collect()))]
    assert (
        ranked_df.columns == [*df.columns, "position"]
        and sorted(map(tuple, ranked_df.collect())) == expected
    )
