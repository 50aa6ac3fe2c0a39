import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, xxhash64

from millrace.operators.lookup import lookup_join
from millrace.session import session_settings
from tests.support import get_physical_plan

# Lower the thresholds so a small table behaves like one too large to broadcast.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, how):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    skewed_df = spark.range(0, 120_000, numPartitions=8).select(
        join_key, xxhash64("id").alias("noise")
    )
    lookup_df = spark.range(900).groupBy((col("id") % 500).alias("key")).count()
    with session_settings(spark, SKEW_JOIN_CONF):
        result_df = (
            lookup_join(skewed_df, lookup_df, ["key"], how)
            .groupBy("key")
            .agg(F.max(struct("*")))
        )
        result_df.collect()
        assert "skew=true" in get_physical_plan(result_df)
