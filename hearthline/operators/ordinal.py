"""Dense global numbering, ranks and tiles without a single-task window.

``Window.orderBy(...)`` with no partition key moves every row into one task.
These operators instead range-partition the rows on the sort key, number
rows inside each sorted partition, and add the sizes of all earlier
partitions. Only the per-partition sizes (one row per partition, a bound the
caller chooses) are ever broadcast.

The numbered rows are written to the session's shared folder, as compressed
columns, before the offsets are computed, so the sizes and the rows always describe
the same materialised partitioning, even when executors are lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.session import ensure_checkpoint_dir
from hearthline.sources.tables import materialized

_PART = "_ordinal_part"
_POS = "_ordinal_pos"
_OFF = "_ordinal_offset"
_SIZE = "_ordinal_size"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    The rows are cached while the checkpoint is written, so they are computed
    once, and released afterwards; later reads come from the checkpoint files.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_ordinal(df: DataFrame, order: Sequence[Column | str], name: str = "ordinal",
                 start: int = 1, total: str | None = None,
                 partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order``.

    The numbering is dense and unique. Ties in ``order`` are broken by
    whatever order the sort leaves, so callers that need a stable result pass
    a unique key as the last sort column. With ``total`` set, the row count of
    the whole input is added as that column too.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    parts = _partition_count(df, partitions)
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = (ranged
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id()
                          - F.col(_PART).cast("long") * F.lit(1 << 33)))
    tagged = materialized(tagged, "ordinals")

    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_SIZE))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PART,
        F.coalesce(F.sum(_SIZE).over(before), F.lit(0)).cast("long").alias(_OFF),
        *([F.sum(_SIZE).over(Window.partitionBy()).cast("long").alias(total)] if total else []),
    )
    numbered = tagged.join(F.broadcast(offsets), _PART)
    return (numbered
            .withColumn(name, F.col(_OFF) + F.col(_POS) + F.lit(start))
            .drop(_PART, _POS, _OFF))


def with_rank(df: DataFrame, value: str, name: str = "rank", descending: bool = True,
              tiebreak: Sequence[str] = ()) -> DataFrame:
    """SQL ``RANK()``: 1 + the number of rows whose ``value`` sorts strictly before.

    Ties share a rank and leave gaps after them. The rank of each distinct
    value is its first ordinal, found with one aggregate and joined back on the
    value (adaptive execution splits a value that holds many rows).
    """
    key = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    numbered = with_ordinal(df, [key, *tiebreak], name="_rank_ordinal")
    firsts = (numbered.groupBy(F.col(value).alias("_rank_value"))
              .agg(F.min("_rank_ordinal").alias(name)))
    return (numbered.join(firsts, numbered[value].eqNullSafe(firsts["_rank_value"]))
            .drop("_rank_value", "_rank_ordinal"))


def ntile_of(ordinal: Column, count: Column, tiles: int) -> Column:
    """SQL ``NTILE(tiles)`` from a 1-based ordinal and the row count.

    Groups are consecutive and differ in size by at most one, larger groups
    first; with fewer rows than tiles, every row is its own group.
    """
    q = F.floor(count / F.lit(tiles)).cast("long")
    r = (count - q * F.lit(tiles)).cast("long")
    big = r * (q + F.lit(1))
    return (F.when(ordinal <= big, F.floor(F.try_divide(ordinal - 1, q + 1)) + 1)
            .otherwise(r + F.floor(F.try_divide(ordinal - 1 - big, q)) + 1)).cast("int")


def with_ntile(df: DataFrame, order: Sequence[Column | str], tiles: int,
               name: str = "ntile") -> DataFrame:
    numbered = with_ordinal(df, order, name="_ntile_ordinal", total="_ntile_count")
    return (numbered.withColumn(name, ntile_of(F.col("_ntile_ordinal"), F.col("_ntile_count"), tiles))
            .drop("_ntile_ordinal", "_ntile_count"))
