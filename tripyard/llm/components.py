"""Connected components of a graph held as a DataFrame of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of `links` (a, b): its id and component, the smallest id that links reach.

    Each round gives every node the smallest label among its neighbours' and then the label
    of that label, so that paths shrink by more than half a round. Only changed counts reach
    the driver; labels stay in the shared checkpoint folder.
    """
    both = links.union(links.select("b", "a")).where("a != b").distinct().checkpoint()
    labels = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("id"), F.least("a", "low").alias("component"))
    labels = labels.checkpoint()
    while True:
        near = (
            both.join(labels.withColumnRenamed("id", "b"), "b")
            .groupBy("a")
            .agg(F.min("component").alias("low"))
            .join(labels.withColumnRenamed("id", "a"), "a")
            .select("a", F.least("low", "component").alias("low"), F.col("component").alias("before"))
        )
        jump = labels.select(F.col("id").alias("low"), F.col("component").alias("lower"))
        after = near.join(jump, "low", "left").select("a", F.least("low", "lower").alias("component"), "before").checkpoint()
        labels = after.select(F.col("a").alias("id"), "component")
        if after.where("component != before").isEmpty():
            return labels
