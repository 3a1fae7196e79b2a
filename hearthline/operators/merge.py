"""Keyed merges of a batch into a stored table, as DataFrame joins.

Parquet tables have no MERGE, primary keys or identity columns, so each
upsert flavour is a pair of aggregates and a join:

* :func:`insert_missing` - insert-if-absent: stored rows always win, and one
  batch row per new key (the first in batch order) is added;
* :func:`upsert_rows` - replace whole rows: the last batch row per key wins;
* :func:`upsert_columns` - update some columns: updatable columns come from
  the last batch row, the others from the stored row, or else the first
  batch row;
* :func:`assign_ids` - fresh dense ids above the stored maximum for new keys;
* :func:`attach_keys` - hand each batch row the id of its merged parent;
* :func:`apply_defaults` - fill columns a batch omits with schema defaults.

First/last batch rows are picked with ``min_by``/``max_by`` over a struct of
the values, which combine map-side and keep NULL values intact (a NULL in the
chosen row stays NULL rather than falling back to another row).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.operators.ordinal import with_ordinal


def _order(order: str | Sequence[str]) -> Column:
    cols = [order] if isinstance(order, str) else list(order)
    return F.struct(*cols) if len(cols) > 1 else F.col(cols[0])


def first_per_key(batch: DataFrame, key: Sequence[str], order: str | Sequence[str],
                  values: Sequence[str]) -> DataFrame:
    """One row per key: ``values`` of the batch row that comes first in ``order``."""
    agg = batch.groupBy(*key).agg(F.min_by(F.struct(*values), _order(order)).alias("_first"))
    return agg.select(*key, "_first.*")


def last_per_key(batch: DataFrame, key: Sequence[str], order: str | Sequence[str],
                 values: Sequence[str]) -> DataFrame:
    """One row per key: ``values`` of the batch row that comes last in ``order``."""
    agg = batch.groupBy(*key).agg(F.max_by(F.struct(*values), _order(order)).alias("_last"))
    return agg.select(*key, "_last.*")


def insert_missing(target: DataFrame, batch: DataFrame, key: Sequence[str],
                   order: str | Sequence[str]) -> DataFrame:
    """Stored rows unchanged plus the first batch row of each key not stored; adds ``is_new``."""
    values = [c for c in target.columns if c not in key]
    firsts = first_per_key(batch, key, order, values)
    new = firsts.join(target.select(*key), list(key), "left_anti")
    return (target.withColumn("is_new", F.lit(False))
            .unionByName(new.select(*target.columns).withColumn("is_new", F.lit(True))))


def upsert_rows(target: DataFrame, batch: DataFrame, key: Sequence[str],
                order: str | Sequence[str]) -> DataFrame:
    """Stored rows whose key the batch lacks, plus the last batch row of every batch key."""
    values = [c for c in target.columns if c not in key]
    lasts = last_per_key(batch, key, order, values).select(*target.columns)
    kept = target.join(lasts.select(*key), list(key), "left_anti")
    return kept.unionByName(lasts)


def upsert_columns(target: DataFrame, batch: DataFrame, key: Sequence[str],
                   update: Sequence[str], order: str | Sequence[str]) -> DataFrame:
    """Merge by key: ``update`` columns from the last batch row, the rest stored or first.

    Adds ``is_new`` (the key was not stored). Presence is decided by a flag,
    not by NULL tests, so NULL values survive both ways.
    """
    fixed = [c for c in target.columns if c not in key and c not in update]
    agg = batch.groupBy(*key).agg(
        F.min_by(F.struct(*fixed), _order(order)).alias("_first") if fixed else F.lit(None).alias("_first"),
        F.max_by(F.struct(*update), _order(order)).alias("_last"))
    stored = target.withColumn("_stored", F.lit(True))
    merged = stored.join(agg.withColumn("_batched", F.lit(True)), list(key), "full")
    is_stored = F.coalesce(F.col("_stored"), F.lit(False))
    is_batched = F.coalesce(F.col("_batched"), F.lit(False))
    cols = []
    for c in target.columns:
        if c in key:
            cols.append(F.col(c))
        elif c in update:
            cols.append(F.when(is_batched, F.col(f"_last.{c}")).otherwise(stored[c]).alias(c))
        else:
            cols.append(F.when(is_stored, stored[c]).otherwise(F.col(f"_first.{c}")).alias(c))
    return merged.select(*cols, (~is_stored).alias("is_new"))


def changed_rows(target: DataFrame, batch: DataFrame, key: str, update: Sequence[str]) -> DataFrame:
    """The batch rows that a merge by ``key`` would add or whose ``update`` columns it would change; adds ``is_new``.

    ``key`` is unique on both sides. Only stored rows that the batch names meet
    it, so a small batch never makes the target shuffle.
    """
    named = target.join(batch.select(key), key, "left_semi")
    stored = named.select(key, F.lit(True).alias("_stored"), *[F.col(c).alias(f"_old_{c}") for c in update])
    changed = F.col("_stored").isNull()
    for c in update:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    return batch.join(stored, key, "left").filter(changed).select(*batch.columns, F.col("_stored").isNull().alias("is_new"))


def merge_changes(target: DataFrame, changes: DataFrame, key: str, update: Sequence[str]) -> DataFrame:
    """The target with the result of :func:`changed_rows` merged in: new rows whole, of others the ``update`` columns."""
    new = changes.filter("is_new").select(*target.columns)
    if not update:
        return target.unionByName(new)
    values = changes.filter("NOT is_new").select(key, F.struct(*update).alias("_new"))
    merged = target.join(values, key, "left").select(
        *[F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in update else F.col(c)
          for c in target.columns])
    return merged.unionByName(new)


def assign_ids(new_keys: DataFrame, stored: DataFrame, id_col: str,
               order: Sequence[str]) -> DataFrame:
    """Number new keys m+1, m+2, ... in ``order``, where m is the stored maximum id (0 if none)."""
    base = stored.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()
    numbered = with_ordinal(new_keys, order, name="_new_ordinal")
    return numbered.withColumn(id_col, base + F.col("_new_ordinal")).drop("_new_ordinal")


def attach_keys(batch: DataFrame, parents: DataFrame, batch_key: Sequence[str],
                parent_key: Sequence[str], id_col: str) -> DataFrame:
    """Each batch row with the id of the parent whose natural key equals its own."""
    renamed = parents.select(F.col(id_col), *[F.col(p).alias(b) for p, b in zip(parent_key, batch_key)])
    return batch.join(renamed, list(batch_key), "left")


def apply_defaults(batch: DataFrame, defaults: Mapping[str, object]) -> tuple[DataFrame, list[str]]:
    """Add every defaulted column the batch omits; a column present, even NULL, is kept.

    Returns the completed batch and the names of the columns that were filled.
    """
    filled = [c for c in defaults if c not in batch.columns]
    out = batch
    for c in filled:
        out = out.withColumn(c, F.lit(defaults[c]))
    return out, filled
