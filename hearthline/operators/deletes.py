"""Deletes that follow the references between tables.

Every reference has a delete rule. Deleting a row takes the rows that refer to
it by ``cascade`` along, and theirs in turn. It is blocked while a row that
would stay refers to a deleted one by ``restrict``. Rows that refer by
``set_null`` stay and lose the reference.

All references are stacked into one table of links between rows, so each step
of the walk is one join, whatever the number of tables, and any number of
requests are judged together. The walk takes as many steps as cascades follow
each other; every step is written, so a lost executor costs only its own tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline import schema as S
from hearthline.sources.tables import materialized

Tables = Mapping[str, DataFrame]
References = Sequence[tuple[str, str, str, str]]
ROW = ["table_name", "row_id"]


def row_links(tables: Tables, references: References) -> DataFrame:
    """(table_name, row_id, column_name, parent_table, parent_id, rule): every reference of every row that isn't NULL."""
    links = None
    for child, column, parent, rule in references:
        if child not in tables or parent not in tables:
            continue
        df = tables[child]
        part = df.filter(F.col(column).isNotNull()).select(
            F.lit(child).alias("table_name"), F.col(df.columns[0]).cast("long").alias("row_id"), F.lit(column).alias("column_name"),
            F.lit(parent).alias("parent_table"), F.col(column).cast("long").alias("parent_id"), F.lit(rule).alias("rule"))
        links = part if links is None else links.unionByName(part)
    if links is None:
        raise ValueError("none of the references lies between the given tables")
    return links


def all_rows(tables: Tables) -> DataFrame:
    """(table_name, row_id) of every row."""
    rows = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).cast("long").alias("row_id"))
        rows = part if rows is None else rows.unionByName(part)
    return rows


@dataclass(frozen=True)
class DeletePlan:
    """What requests would do: the rows that go, and the links from rows that stay to rows that go.

    Both name their ``request``; ``left`` has the columns of :func:`row_links`.
    """

    gone: DataFrame
    left: DataFrame

    def judged(self) -> DataFrame:
        """(request, blocked_by, deleted_rows, cleared_rows); a blocked request deletes and clears nothing."""
        blocked = F.collect_set(F.when(F.col("rule") == S.RESTRICT, F.col("table_name")))
        cleared = self.left.filter(F.col("rule") == S.SET_NULL).select("request", *ROW).distinct().groupBy("request").agg(
            F.count(F.lit(1)).alias("cleared"))
        free = F.size("blocked_by") == 0
        return (self.gone.groupBy("request").agg(F.count(F.lit(1)).alias("deleted"))
                .join(self.left.groupBy("request").agg(F.array_sort(blocked).alias("blocked_by")), "request", "left")
                .join(cleared, "request", "left")
                .withColumn("blocked_by", F.coalesce("blocked_by", F.array().cast("array<string>")))
                .select("request", "blocked_by", F.when(free, F.col("deleted")).otherwise(0).alias("deleted_rows"),
                        F.when(free, F.coalesce("cleared", F.lit(0))).otherwise(0).alias("cleared_rows")))


def plan_deletes(tables: Tables, references: References, requests: DataFrame) -> DeletePlan:
    """Walk from the requested rows (request, table_name, row_id) along the references.

    Rows of one ``request`` are deleted together or not at all, and requests
    don't see each other. Requested rows that don't exist are ignored, repeated
    ones count once.
    """
    links = row_links(tables, references)
    cascades = links.filter(F.col("rule") == S.CASCADE).select(*ROW, "parent_table", "parent_id")
    reached = materialized(requests.select("request", *ROW).distinct().join(all_rows(tables), ROW, "left_semi"), "deletes")
    gone = reached
    while not reached.isEmpty():
        parents = reached.select("request", F.col("table_name").alias("parent_table"), F.col("row_id").alias("parent_id"))
        further = cascades.join(parents, ["parent_table", "parent_id"]).select("request", *ROW).distinct()
        reached = materialized(further.join(gone, ["request", *ROW], "left_anti"), "deletes")
        gone = gone.unionByName(reached)
    parents = gone.select("request", F.col("table_name").alias("parent_table"), F.col("row_id").alias("parent_id"))
    left = (links.filter(F.col("rule") != S.CASCADE).join(parents, ["parent_table", "parent_id"])
            .join(gone, ["request", *ROW], "left_anti"))
    return DeletePlan(gone, materialized(left, "deletes"))


def apply_plan(tables: Tables, plan: DeletePlan) -> dict[str, DataFrame]:
    """The tables that an unblocked plan changes, without its rows and with its references cleared."""
    changed = {}
    for (name,) in plan.gone.select("table_name").distinct().collect():
        ids = plan.gone.filter(F.col("table_name") == name).select(F.col("row_id").alias("_gone")).distinct()
        changed[name] = tables[name].join(ids, F.col(tables[name].columns[0]) == F.col("_gone"), "left_anti")
    for name, column in plan.left.select("table_name", "column_name").distinct().collect():
        df = changed.get(name, tables[name])
        links = plan.left.filter((F.col("table_name") == name) & (F.col("column_name") == column))
        cleared = links.select(F.col("row_id").alias("_cleared")).distinct()
        kept = F.when(F.col("_cleared").isNull(), df[column])
        changed[name] = (df.join(cleared, df[df.columns[0]] == F.col("_cleared"), "left")
                         .select(*[kept.alias(c) if c == column else df[c] for c in df.columns]))
    return changed
