"""Connected components of entities linked through shared keys.

Entities (cases) and keys (an address, a coordinate pair) form a bipartite graph. Each round
every key takes the smallest label among its entities (a partial aggregate, so a key shared by a
huge number of entities is reduced before the shuffle), every entity takes the smallest label
among its keys, and labels then jump to their label's label, which shortens long chains quickly.
The loop runs until no label changes, however long the chains; each round's labels are
checkpointed so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civic_metrics.session import checkpoint_dir


def connected_components(spark: SparkSession, entities: DataFrame, memberships: DataFrame,
                         entity: str = "id", key: str = "key") -> DataFrame:
    """Label every entity with the smallest entity id of its component.

    ``entities`` has one row per entity (column ``entity``); ``memberships`` has ``(entity, key)``
    pairs. Returns ``entity, component``. Entities without keys are their own component.
    """
    checkpoint_dir(spark)
    links = memberships.select(F.col(entity).alias("id"), F.col(key).alias("key")).distinct()
    links = links.checkpoint()
    labels = entities.select(F.col(entity).alias("id"), F.col(entity).alias("label")).checkpoint()
    while True:
        key_min = links.join(labels, "id").groupBy("key").agg(F.min("label").alias("key_label"))
        offered = links.join(key_min, "key").groupBy("id").agg(F.min("key_label").alias("offer"))
        lowered = labels.join(offered, "id", "left").select(
            "id", F.least("label", F.coalesce("offer", "label")).alias("label"))
        parent = lowered.select(F.col("id").alias("label"), F.col("label").alias("grand"))
        jumped = lowered.join(parent, "label", "left").select(
            "id", F.least("label", F.coalesce("grand", "label")).alias("label")).checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("label", "before"), "id")
                   .where(F.col("label") != F.col("before")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    return labels.select(F.col("id").alias(entity), F.col("label").alias("component"))
