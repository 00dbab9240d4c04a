"""Track the latest result per message key. Later messages correct or withdraw earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podiumflow.operators.ordered import latest_per_key
from podiumflow.operators.reshaping import union_all
from podiumflow.sources.schemas import Types
from podiumflow.sources.topics import ARRIVAL_ORDER, MESSAGE_TYPES
from podiumflow.sources.versioned import KeyedTable, id_ranges

KEYED_ARRIVAL_TYPES = {
    name: MESSAGE_TYPES[name] for name in ("msg_key", *ARRIVAL_ORDER)
}
# Keys are usually result IDs, partitioned by range. Other keys are hashed into a few partitions.
KEY_RANGE_PARTITION = (
    f"nvl({id_ranges('try_cast(string(msg_key) AS BIGINT)')}, hash(msg_key) % 8)"
)


class LatestResults:
    """Stores selected fields of the latest message per key so aggregates can apply corrections."""

    def __init__(self, spark: SparkSession, path: str, field_types: Types):
        self._fields = list(field_types)
        self._table = KeyedTable(
            spark,
            path,
            {**KEYED_ARRIVAL_TYPES, **field_types},
            ["msg_key"],
            ARRIVAL_ORDER,
            KEY_RANGE_PARTITION,
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch and return its changelog: `n` = 1 for current rows, -1 for retractions.

        Messages with a null key are always treated as inserts.
        """
        keyed = batch_df.filter("msg_key IS NOT NULL").select(
            *KEYED_ARRIVAL_TYPES, *self._fields
        )
        self._table.upsert(latest_per_key(keyed, ["msg_key"], ARRIVAL_ORDER), batch_id)
        updates = self._table.read_batch(batch_id)
        before = self._table.read(before=batch_id, only=updates)
        after = latest_per_key(before.unionByName(updates), ["msg_key"], ARRIVAL_ORDER)
        signed_dfs = [(after, 1), (batch_df.filter("msg_key IS NULL"), 1), (before, -1)]
        return union_all(
            df.selectExpr(*self._fields, f"{sign}L AS n") for df, sign in signed_dfs
        )
