"""Tests that rows are repartitioned evenly before model selection makes repeated passes over them."""

from pyspark.sql.functions import spark_partition_id

from spendstrata.config import FEATURES
from spendstrata.operators.clustering.selection import ClusteringInputs


def test_skewed_input_is_repartitioned_evenly_across_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    ids = spark.range(1000 * cores, numPartitions=1).union(
        spark.range(-cores, 0, numPartitions=cores)
    )
    with ClusteringInputs(
        ids.selectExpr("id AS account_id", *(f"id AS {name}" for name in FEATURES))
    ) as inputs:
        sizes = [
            row[1]
            for row in inputs.points()
            .blocks.groupBy(spark_partition_id())
            .sum("n")
            .collect()
        ]
    assert (
        sum(sizes) == 1001 * cores
        and len(sizes) % cores == 0
        and max(sizes) < 1.3 * min(sizes)
    )
