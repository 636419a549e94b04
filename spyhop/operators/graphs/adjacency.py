"""Pre-partitioned arcs for iterative algorithms, so each iteration shuffles node states rather than the graph."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spyhop.operators.joins import join_lookup
from spyhop.operators.lineage import materialize

ARCS_PER_TASK = 4_000_000

# Below this many arcs, starting another task costs more than it saves.
_MIN_ARCS_PER_TASK = 100_000


class Adjacency:
    """Context manager for a cached, partitioned and sorted copy of a materialized arc table (`src`, `dst`, ...).

    A hub node with more than `arcs_per_task` arcs is split into shards, and its state is replicated to each shard.
    Cached blocks lost with an executor are recomputed from the materialized table.
    """

    def __init__(self, arcs_df: DataFrame, arcs_per_task: int = ARCS_PER_TASK):
        arc_count = arcs_df.count()
        self._hubs = None
        self._keys = ["src"]
        if arc_count > arcs_per_task:
            shard_counts_df = arcs_df.groupBy("src").agg(
                F.ceil(F.count("*") / arcs_per_task).alias("_shards")
            )
            hubs_df = materialize(shard_counts_df.filter("_shards > 1"))
            if not hubs_df.isEmpty():
                self._hubs = hubs_df
                self._keys = ["src", "_shard"]
                arcs_df = self._with_shard(arcs_df, "pmod(xxhash64(dst), _shards)")

        parallelism = arcs_df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            ceil(arc_count / arcs_per_task),
            min(parallelism, ceil(arc_count / _MIN_ARCS_PER_TASK)),
            1,
        )
        self._arcs = arcs_df.repartition(
            num_partitions, *self._keys
        ).sortWithinPartitions(*self._keys)

    def __enter__(self) -> "Adjacency":
        self._arcs.persist()
        return self

    def __exit__(self, *_) -> None:
        self._arcs.unpersist()

    def send(self, states_df: DataFrame) -> DataFrame:
        """Return the outgoing arcs of each `node` in `states_df`, joined with that node's state columns."""
        src_states_df = states_df.withColumnRenamed("node", "src")
        if self._hubs is not None:
            src_states_df = self._with_shard(
                src_states_df, "explode(sequence(0, _shards - 1))"
            )
        return self._arcs.join(src_states_df, self._keys).drop("_shard")

    def _with_shard(self, df: DataFrame, shard_expr: str) -> DataFrame:
        joined_df = join_lookup(df, self._hubs, "src", "left").fillna(1, ["_shards"])
        return joined_df.withColumn("_shard", F.expr(shard_expr)).drop("_shards")
