"""Quality label deduplication and bounded sampling of labelled documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64


def deduplicate_labels(labels: DataFrame, docs: DataFrame, id_col: str) -> DataFrame:
    """Return one ``label`` per ``id``, with the id cast to its type in ``docs``.

    Rows with a null id or a label other than 0 or 1 are dropped. Conflicting labels resolve to 0 (low quality).
    """
    typed_labels = labels.select(
        col(id_col).cast(docs.schema[id_col].dataType).alias("id"),
        col("label").cast("int").alias("label"),
    )
    return (
        typed_labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
    )


def deterministic_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` rows, ordered by a seeded hash of ``id`` so the result is independent of partitioning."""
    return df.orderBy(xxhash64(lit(seed), "id")).limit(size)
