"""Statistics that Spark lacks, or defines differently.

The SQL templates aggregate the column ``{0}``. They detect a constant column by comparing min and max, because
a variance merged across partitions can be slightly nonzero due to rounding error.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, reflect, when

# Average the float32 part and the residual separately, because rounding errors accumulate over many equal values.
MEAN = "if(min({0}) = max({0}), double(min({0})), avg(float({0})) + avg({0} - double(float({0}))))"
POPULATION_STD = "if(min({0}) = max({0}), 0D, stddev_pop({0}))"
SUM_OF_SQUARES = "if(min({0}) = max({0}), 0D, var_pop({0}) * count({0}))"

# Probabilities and densities below this are reported as zero.
NEGLIGIBLE = 1e-100


def zero_if_negligible(value: Column) -> Column:
    return when(value < NEGLIGIBLE, 0.0).otherwise(value)


def f_upper_tail(statistic: Column, between_dof: Column, within_dof: Column) -> Column:
    """Return the F distribution's upper-tail probability, using the incomplete beta function bundled with Spark."""
    p_value = reflect(
        lit("org.apache.commons.math3.special.Beta"),
        lit("regularizedBeta"),
        within_dof / (within_dof + between_dof * statistic),
        within_dof / 2.0,
        between_dof / 2.0,
    )
    return when(statistic.isNotNull(), zero_if_negligible(p_value.cast("double")))
