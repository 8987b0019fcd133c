"""Tables that a stream extends batch by batch, readable as they stood after any batch."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The batch that holds what was there before the stream began.
START = -1


class BatchStore:
    """A folder of tables whose rows lie under the number of the batch that added them.

    A batch is marked as complete after all its tables are written, and only complete batches are
    read. A batch that is tried again replaces what its first attempt left, so a stop at any moment
    neither loses nor doubles rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, batch_id: int, **tables: DataFrame) -> None:
        for name, rows in tables.items():
            rows.write.mode("overwrite").parquet(f"{self.path}/{name}/batch_id={batch_id}")
        self.spark.range(1).write.mode("overwrite").parquet(f"{self.path}/complete/batch_id={batch_id}")

    def batches(self) -> list[int]:
        """Numbers of the complete batches in order."""
        try:
            rows = self.spark.read.parquet(f"{self.path}/complete").select("batch_id").distinct().collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(r["batch_id"] for r in rows)

    def read(self, name: str, as_of: int | None = None) -> DataFrame:
        """Rows of table ``name`` with their ``batch_id``, up to batch ``as_of`` (all when None)."""
        complete = self.spark.read.parquet(f"{self.path}/complete").select("batch_id")
        rows = self.spark.read.parquet(f"{self.path}/{name}").join(complete, "batch_id", "left_semi")
        return rows if as_of is None else rows.where(F.col("batch_id") <= as_of)
