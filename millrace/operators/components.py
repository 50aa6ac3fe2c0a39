"""Connected components of items linked by shared traits, without generating all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from millrace.operators.lookup import lookup_join
from millrace.session import materialize


def group_by_shared_traits(traits: DataFrame) -> DataFrame:
    """Label each ``item`` with the smallest item reachable through shared ``trait`` values.

    Items with the same trait are linked to the smallest one, forming a star rather than a clique.
    Label propagation with pointer jumping then runs over those edges until convergence.
    """
    traits = materialize(traits.select("item", "trait"))
    min_items = traits.groupBy("trait").agg(F.min("item").alias("other"))
    star_edges = lookup_join(traits, min_items, ["trait"]).select("item", "other")
    edges = materialize(star_edges.union(star_edges.select("other", "item")).distinct())
    labels = edges.groupBy("item").agg(F.min(least("item", "other")).alias("label"))
    while True:
        candidates = lookup_join(
            edges.union(labels), labels.withColumnRenamed("item", "other"), ["other"]
        )
        min_labels = candidates.groupBy("item").agg(F.min("label").alias("offer"))
        joined = materialize(labels.join(min_labels, "item"))
        labels = joined.select("item", least("label", "offer").alias("label"))
        if joined.filter(col("offer") < col("label")).isEmpty():
            return labels
