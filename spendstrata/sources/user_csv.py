"""Parsing of user-supplied CSV files. Unlike depot exports, they may use any column order and decimal values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    get,
    split,
    translate,
    when,
)

from spendstrata.config import (
    CODE_COLUMNS,
    CODE_TITLES,
    FEATURE_TITLES,
    FEATURES,
    VALUE_COLUMNS,
)
from spendstrata.operators.joins import join_lookup
from spendstrata.sources.exports import is_data_line, strip_carriage_return

# Possessive quantifiers keep every match linear in the length of the line.
_INTEGER = r"\A-?+[0-9]++\z"
_DECIMAL = r"\A[-+]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][-+]?+[0-9]++)?+\z"
_FIELD = ' *+(?:"[^", ]*+"|[^", ]*+) *+'
_VALID_LINE_PATTERN = rf"\A{_FIELD}(?:,{_FIELD}){{{len(VALUE_COLUMNS) - 1}}}\z"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Like ``exports.classify_lines``, but resolve columns from each file's header and parse spend as doubles."""
    positions = array(
        *(
            array_position(_fields(), title).cast("int")
            for title in CODE_TITLES + FEATURE_TITLES
        )
    )
    headers = (
        lines.where("line_no = 1")
        .select("file_name", positions.alias("places"))
        .where("array_min(places) > 0")
    )
    raw = {
        name: get("fields", col("places")[index] - 1)
        for index, name in enumerate(VALUE_COLUMNS)
    }
    code_cols = {
        name: when(raw[name].rlike(_INTEGER), raw[name].try_cast("int"))
        for name in CODE_COLUMNS
    }
    # Adding 0.0 normalizes -0.0 to 0.0.
    spend_cols = {
        name: when(raw[name].rlike(_DECIMAL), raw[name].try_cast("double") + 0.0)
        for name in FEATURES
    }
    n_finite_sql = " + ".join(
        f"int(coalesce(abs(double({name})) < double('inf'), false))"
        for name in VALUE_COLUMNS
    )
    reason = f"""CASE WHEN places IS NULL THEN 'bad_header'
                      WHEN fields IS NULL OR {n_finite_sql} < size(array_remove(fields, '')) THEN 'malformed'
                      WHEN array_contains(fields, '') THEN 'missing'
                      WHEN least({", ".join(FEATURES)}) < 0 THEN 'negative' END"""
    return (
        join_lookup(lines.where(is_data_line()), headers, ["file_name"])
        .withColumn("fields", _fields())
        .withColumns(code_cols | spend_cols)
        .withColumn("reason", expr(reason))
        .selectExpr(
            "file_name",
            "line_no",
            "if(reason IS NULL, NULL, raw_line) AS raw_line",
            *VALUE_COLUMNS,
            "reason",
        )
    )


def _fields() -> Column:
    """Split a valid eight-field line into unquoted fields. Names and numbers never contain quotes, commas or spaces."""
    return when(
        strip_carriage_return().rlike(_VALID_LINE_PATTERN),
        split(translate(strip_carriage_return(), '" ', ""), ","),
    )
