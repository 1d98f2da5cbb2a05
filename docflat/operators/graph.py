"""Connected components of a bipartite membership graph (items linked through shared tokens).

Min-label propagation with shortcutting: each round, a token takes the smallest label of its
items, an item takes the smallest label of its tokens, and then every item jumps to the label
of its label.  Every round is two joins and two partial aggregations; the label table is
checkpointed to the session's checkpoint folder so lineage stays short and a lost executor
only costs the current round.  The loop runs on the driver over rounds, never over data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflat.session import ensure_checkpoint_dir


def connected_components(items: DataFrame, membership: DataFrame, item: str = "item",
                         token: str = "token") -> DataFrame:
    """Label every item with the smallest item of its component.

    ``items`` holds one column ``item`` (distinct values); ``membership`` holds ``(item, token)``
    pairs.  Items sharing a token are linked; links are followed transitively.  Returns
    ``(item, component)``; an item without tokens is its own component.
    """
    spark = items.sparkSession
    ensure_checkpoint_dir(spark)
    pairs = membership.select(F.col(item).alias("i"), F.col(token).alias("t")).distinct()
    pairs = pairs.checkpoint()
    labels = items.select(F.col(item).alias("i"), F.col(item).alias("label")).checkpoint()
    while True:
        token_label = pairs.join(labels, "i").groupBy("t").agg(F.min("label").alias("label"))
        proposed = (pairs.join(token_label, "t").select("i", "label")
                    .unionByName(labels).groupBy("i").agg(F.min("label").alias("label"))
                    .checkpoint())
        # Shortcut: follow the label's own label one step.
        parent = proposed.select(F.col("i").alias("j"), F.col("label").alias("l2"))
        new_labels = (proposed.join(parent, proposed["label"] == parent["j"], "left")
                      .select("i", F.least(F.col("label"), F.coalesce(F.col("l2"), F.col("label")))
                              .alias("label"))
                      .checkpoint())
        changed = (new_labels.withColumnRenamed("label", "new")
                   .join(labels.withColumnRenamed("label", "old"), "i")
                   .where(F.col("new") != F.col("old")).limit(1).count())
        labels = new_labels
        if changed == 0:
            break
    return labels.select(F.col("i").alias(item), F.col("label").alias("component"))
