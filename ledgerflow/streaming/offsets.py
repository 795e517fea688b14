"""Which broker records a stream has stored already.

The table holds only record keys, in one folder per broker partition and block of offsets.  A micro-batch
reads the folders its own records fall in, so a partition that lags behind the others costs one more small
folder and never a second look at the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.messages import RECORD_KEY
from ledgerflow.plans.storage import existing_paths

BLOCK_OFFSETS = 1_000_000
_SCHEMA = "topic string, partition_id int, msg_offset bigint, batch_id bigint"


class StoredOffsets:
    """Keys of stored records with the micro-batch that brought them."""

    def __init__(self, spark: SparkSession, path: str, block_offsets: int = BLOCK_OFFSETS):
        self.spark, self.path = spark, path
        self._block = F.concat_ws(
            "-", F.hex(F.xxhash64("topic", "partition_id")), F.floor(F.col("msg_offset") / F.lit(block_offsets))
        )

    def near(self, records: DataFrame) -> DataFrame:
        """The stored keys in the blocks that ``records`` fall in."""
        # One value per broker partition and block that the micro-batch touches.
        blocks = [row[0] for row in records.select(self._block).distinct().collect()]
        paths = existing_paths(self.spark, [f"{self.path}/block={block}" for block in blocks])
        if not paths:
            return self.spark.createDataFrame([], _SCHEMA)
        return self.spark.read.schema(_SCHEMA).parquet(*paths)

    def add(self, records: DataFrame, batch_id: int) -> None:
        keys = records.select(*RECORD_KEY, F.lit(batch_id).cast("bigint").alias("batch_id"), self._block.alias("block"))
        keys.write.mode("append").partitionBy("block").parquet(self.path)
