"""Cross joins with a parameter grid, for parameter sweeps."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tidewick.operators.skew import hash_salt
from tidewick.workspace import get_shuffle_partitions

MAX_INLINE_GRID_SIZE = 1_000


def cross_join_param_grid(
    df: DataFrame, settings: DataFrame, max_inline: int = MAX_INLINE_GRID_SIZE
) -> DataFrame:
    """Cross join ``df`` with the parameter grid ``settings``.

    Aggregate the result immediately so the replicated rows exist only within the partial aggregation stage. A grid
    of at most ``max_inline`` rows is inlined in the plan as a literal, which avoids a shuffle. For a larger grid,
    ``df`` is hashed into evenly sized shards, and each shard is joined with a copy of the grid.
    """
    grid = settings.limit(max_inline + 1).collect()
    if len(grid) <= max_inline:
        grid_literal = F.from_json(
            F.lit(json.dumps([row.asDict() for row in grid])),
            ArrayType(settings.schema),
        )
        return df.select("*", F.inline(grid_literal))
    sharded_df = df.withColumn("_shard", hash_salt(df, *df.columns))
    replicated_df = settings.withColumn(
        "_shard",
        F.expr(f"explode(sequence(0, {get_shuffle_partitions(df.sparkSession) - 1}))"),
    )
    return sharded_df.join(replicated_df.hint("merge"), "_shard").drop("_shard")
