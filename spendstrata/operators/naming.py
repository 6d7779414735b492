"""Rule-based segment names, interpretations and recommended actions, derived from segment profiles."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    printf,
    row_number,
    try_divide,
    when,
)

from spendstrata.config import CHANNEL_NAMES, FEATURE_TITLES, FEATURES
from spendstrata.functions.columns import feature_title, percentage
from spendstrata.operators.profiles import (
    MEAN_SPEND_SQL,
    SEGMENT_COLUMNS,
    percent_within,
)


class SegmentArchetype(NamedTuple):
    channel: str
    leading_features: tuple[str, str]
    action_code: str
    action: str


# Segment names list an archetype's two features in this order, regardless of which has the higher spend.
KNOWN_ARCHETYPES = (
    SegmentArchetype(
        "Horeca",
        ("fresh", "frozen"),
        "fresh_frozen_bundles",
        "Offer kitchens bundles of %s and %s",
    ),
    SegmentArchetype(
        "Retail",
        ("grocery", "milk"),
        "grocery_milk_cross_selling",
        "Cross-sell %s and %s to shops",
    ),
)
DEFAULT_ACTION_CODE = "top_category_offers"
DEFAULT_ACTION_TEMPLATE = "Aim offers at %s and %s"


def characterize_segments(sums_df: DataFrame, fitted: bool = False) -> DataFrame:
    """Aggregate ``segment_sums`` into one row per segment with its top features, channel, value, name and action.

    Manually assigned segments are named from their rounded profile means, and get no name without a known channel.
    Every ``fitted`` cluster needs a name: its means are ranked unrounded, and having no known channel counts as a tie.
    """
    mean_exprs = {name: MEAN_SPEND_SQL.format(name) for name in FEATURES}
    # Both arrays are sorted descending. Ties go to the earlier feature or the lower channel code.
    spend_structs = ", ".join(
        f"struct({f'sum({name})' if fitted else mean_sql} AS amount, {-index} AS precedence, "
        f"{mean_sql} AS mean, '{name}' AS name)"
        for index, (name, mean_sql) in enumerate(mean_exprs.items())
    )
    channel_structs = ", ".join(
        f"struct(sum(if(channel_code = {code}, n, 0)) AS n, {-code} AS precedence, '{name}' AS name)"
        for code, name in CHANNEL_NAMES.items()
    )
    ranked = sums_df.groupBy(*SEGMENT_COLUMNS).agg(
        F.sum("n").alias("n_accounts"),
        expr(f"double({' + '.join(mean_exprs.values())}) AS total_mean_spend"),
        expr(f"sort_array(array({spend_structs}), false) AS spends"),
        expr(f"sort_array(array({channel_structs}), false) AS channels"),
        F.sum(when(col("channel_code").isin(*CHANNEL_NAMES), col("n"))).alias(
            "n_with_channel"
        ),
    )
    profiles = ranked.withColumns(
        {
            "pct": percent_within("k"),
            "first_feature": expr("spends[0].name"),
            "second_feature": expr("spends[1].name"),
            "first_mean": expr("double(spends[0].mean)"),
            "second_mean": expr("double(spends[1].mean)"),
            "majority_channel": expr(
                f"if({fitted} OR n_with_channel > 0, channels[0].name, NULL)"
            ),
            "majority_pct": percentage(expr("channels[0].n"), col("n_with_channel")),
        }
    ).drop("spends", "channels", "n_with_channel")
    total_spend = col("total_mean_spend")
    k_window = Window.partitionBy("k")
    is_highest = total_spend == F.max(total_spend).over(k_window)
    titles = dict(zip(FEATURES, FEATURE_TITLES))
    category_label = _lookup_by_archetype(
        [
            "/".join(titles[name] for name in archetype.leading_features)
            for archetype in KNOWN_ARCHETYPES
        ],
        concat_ws("/", feature_title("first_feature"), feature_title("second_feature")),
    )
    return profiles.withColumns(
        {
            "segment_name": concat(
                "majority_channel", lit(" "), category_label, lit(" Buyers")
            ),
            "spend_level": when(is_highest, "higher-total-spend").otherwise(
                "lower-total-spend"
            ),
            "value_rank": row_number().over(
                k_window.orderBy(total_spend.desc(), "segment")
            ),
            "times_lowest": try_divide(total_spend, F.min(total_spend).over(k_window)),
            "action_code": _lookup_by_archetype(
                [a.action_code for a in KNOWN_ARCHETYPES], lit(DEFAULT_ACTION_CODE)
            ),
        }
    )


def with_narratives(segments: DataFrame) -> DataFrame:
    """Add ``interpretation``, ``implication`` and ``hypothesis`` columns to characterized segments."""
    first = feature_title("first_feature")
    second = feature_title("second_feature")
    channel_mix = when(
        col("majority_pct").isNotNull(),
        format_string(
            " %.1f%% of those with a known channel are %s.",
            "majority_pct",
            "majority_channel",
        ),
    )
    relative_value = when(
        col("times_lowest") > 1,
        format_string(", %.1f times that of the lowest segment", "times_lowest"),
    )
    action = printf(
        _lookup_by_archetype(
            [a.action for a in KNOWN_ARCHETYPES], lit(DEFAULT_ACTION_TEMPLATE)
        ),
        first,
        second,
    )
    return segments.withColumns(
        {
            "interpretation": format_string(
                "Holds %,d of the accounts (%.1f%%). They spend most on %s (%,.0f a year on average) and %s (%,.0f).%s",
                *("n_accounts", "pct", first, "first_mean", second, "second_mean"),
                channel_mix.otherwise(""),
            ),
            "implication": format_string(
                "%s is the natural lead for selling %s. By value the segment ranks %d, at %,.0f per account%s.",
                *(first, second, "value_rank", "total_mean_spend"),
                relative_value.otherwise(""),
            ),
            "hypothesis": format_string(
                "%s, and compare spend with accounts of the segment that got no such offer.",
                action,
            ),
        }
    )


def value_statements(segments: DataFrame) -> DataFrame:
    """Unpivot each characterized segment's top two features into rows, with its value relative to other segments."""
    return segments.selectExpr(
        *SEGMENT_COLUMNS,
        "stack(2, 1, first_feature, first_mean, 2, second_feature, second_mean) AS (feature_rank, feature, mean_spend)",
        "total_mean_spend",
        "value_rank",
        "times_lowest",
    )


def _lookup_by_archetype(values: list[str], default: Column) -> Column:
    """Return the entry of ``values`` for the segment's archetype, or ``default`` if none matches."""
    matches = (
        when(
            (col("majority_channel") == archetype.channel)
            & col("first_feature").isin(*archetype.leading_features)
            & col("second_feature").isin(*archetype.leading_features),
            value,
        )
        for archetype, value in zip(KNOWN_ARCHETYPES, values)
    )
    return coalesce(*matches, default)
