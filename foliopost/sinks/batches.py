"""Parquet tables written incrementally in numbered batches.

Each batch has its own directory and becomes visible once its write is committed. A batch that is retried after a
failure reads only earlier batches and overwrites only its own directory, so it takes effect exactly once. A table
supports only one writer at a time.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, pmod, rank
from pyspark.sql.types import StructType

from foliopost.folders import (
    SUCCESS_MARKER_OPTIONS,
    escape_glob,
    list_completed_folders,
)
from foliopost.operators.hot_keys import position_block
from foliopost.operators.joins import filter_by_cohort
from foliopost.sinks.scratch import Scratch


def number_bucket(col_name: str, n_buckets: int = 64) -> Column:
    """Assign nearby numbers to the same bucket, so that a batch of recent numbers touches few buckets."""
    return pmod(position_block(col_name), lit(n_buckets))


class BatchTable:
    """A table to which batches are appended.

    ``bucket`` is a non-null, low-cardinality expression over key columns, such as a week or a ``number_bucket``. If
    set, each batch is partitioned by that value, and lookups prune to the partitions that their keys fall in.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        bucket: Column | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partitions = {} if bucket is None else {"bucket": bucket.cast("string")}

    def batches(self, before: int | None = None) -> list[int]:
        """Return the IDs of the committed batches in ascending order."""
        batch_ids = sorted(
            int(name.removeprefix("batch="))
            for name in list_completed_folders(self.spark, self.path)
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 for a new table."""
        return max(self.batches(), default=-1) + 1

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return it as read back from storage."""
        df = df.select(*self.schema.names).withColumns(self._partitions)
        writer = df.write.options(
            partitionOverwriteMode="static", **SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(
            f"{self.path}/batch={batch_id}",
            mode="overwrite",
            partitionBy=list(self._partitions),
        )
        return self._scan([batch_id]).select(*self.schema.names)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot prior to batch ``before``."""
        df = self._scan(batch_ids := self.batches(before))
        return (self._current(df) if len(batch_ids) > 1 else df).select(
            *self.schema.names
        )

    def lookup(
        self, keys_df: DataFrame, keys: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Return the rows of ``read`` whose keys appear in ``keys_df``."""
        stored_df = self._scan(batch_ids := self.batches(before))
        if batch_ids and self._partitions:
            bucket_rows = (
                keys_df.select(self._partitions["bucket"]).distinct().collect()
            )
            stored_df = stored_df.filter(
                col("bucket").isin([bucket for (bucket,) in bucket_rows])
            )
        return self._current(filter_by_cohort(stored_df, keys_df, keys)).select(
            *self.schema.names
        )

    def _current(self, df: DataFrame) -> DataFrame:
        return df

    def _scan(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = StructType(
            [*self.schema, *StructType.fromDDL("batch long, bucket string")]
        )
        if not batch_ids:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        batch_paths = (
            f"{escape_glob(self.path)}/batch={batch_id}" for batch_id in batch_ids
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*batch_paths)
        )


class KeyedTable(BatchTable):
    """A table in which a batch's rows replace all earlier rows with the same keys. Lookups must use only those keys."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        bucket: Column | None = None,
    ) -> None:
        super().__init__(spark, path, schema, bucket)
        self.keys = list(keys)

    def merge(
        self, df: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Union the new rows with the stored rows that share their keys, apply ``combine`` and upsert the result."""
        df = df.select(*self.schema.names)
        with Scratch(self.spark) as scratch:
            if batch_id:
                updates_df = scratch.keep(df)
                df = self.lookup(updates_df, self.keys, before=batch_id).unionByName(
                    updates_df
                )
            self.write(combine(df), batch_id)

    def _current(self, df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.keys).orderBy(desc("batch"))
        return df.withColumn("_rank", rank().over(newest_first)).filter(
            col("_rank") == 1
        )
