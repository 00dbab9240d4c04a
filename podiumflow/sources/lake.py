"""Data lake storage: Parquet tables at `<root>/<layer>/<table>`."""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Prevents preview output from interleaving when tables are written concurrently.
_PREVIEW_LOCK = threading.Lock()


@dataclass(frozen=True)
class Lake:
    """A data lake directory. Each write prints `preview_rows` rows of the table to the job log."""

    spark: SparkSession
    root: str
    preview_rows: int = 20

    def path(self, layer: str, table: str) -> str:
        """Return the directory path of a table."""
        return f"{self.root}/{layer}/{table}"

    def read(self, layer: str, table: str) -> DataFrame:
        """Read the current contents of a table."""
        return self.spark.read.parquet(self.path(layer, table))

    def replace(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, so reruns are idempotent, and return it as read back from storage."""
        path = self.path(layer, table)
        df.write.parquet(path, mode="overwrite")
        written = self.spark.read.schema(df.schema).parquet(path)
        if self.preview_rows:
            with _PREVIEW_LOCK:
                print(f"{layer}/{table}")
                written.show(self.preview_rows, truncate=False)
        return written
