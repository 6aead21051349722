"""Connected components of links that share a hub, by minimum labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from closebook.sources.scratch import materialize


def components(members: DataFrame) -> DataFrame:
    """Smallest node that each node reaches; nodes are linked if they share a hub.

    ``members`` has the columns node (long) and hub.  Each round passes the
    smallest label through the hubs and then follows each label to its own
    label, which halves the remaining distance.  Rows stay as many as the
    input has, and a hub or node of any size is aggregated before the shuffle.
    """
    members = materialize(members.select("node", "hub").distinct())
    labels = materialize(members.groupBy("node").agg(F.min("node").alias("label")))
    while True:
        by_hub = members.join(labels, "node").groupBy("hub").agg(F.min("label").alias("near"))
        near = members.join(by_hub, "hub").groupBy("node").agg(F.min("near").alias("near"))
        target = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        moved = materialize(labels.join(near, "node").join(target, "near").select(
            "node", F.least("near", "far").alias("label"), (F.least("near", "far") < F.col("label")).alias("changed")))
        labels = moved.select("node", "label")
        if moved.filter("changed").isEmpty():
            return labels
