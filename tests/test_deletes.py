"""Deletes along the references, against a model that looks at one row at a time."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from hearthline import jobs
from hearthline import schema as S
from hearthline.operators import deletes as D
from hearthline.plans import reference_sql
from hearthline.sources import snapshots

from compare import assert_same

# Made-up tables: cascades in a chain, from a table to itself and in a circle, and the other rules beside them.
REFERENCES = [("b", "a_id", "a", S.CASCADE), ("c", "b_id", "b", S.CASCADE), ("c", "boss_id", "c", S.CASCADE),
              ("a", "c_id", "c", S.CASCADE), ("d", "c_id", "c", S.RESTRICT), ("d", "b_id", "b", S.CASCADE),
              ("d", "a_id", "a", S.SET_NULL), ("b", "d_id", "d", S.SET_NULL)]
COLUMNS = {"a": ["a_id", "c_id"], "b": ["b_id", "a_id", "d_id"], "c": ["c_id", "b_id", "boss_id"], "d": ["d_id", "c_id", "b_id", "a_id"]}


def made_up_tables(rng: random.Random, rows: int) -> dict[str, list[dict]]:
    pick = lambda: rng.choice([None, None, rng.randint(1, rows)])
    return {name: [dict.fromkeys(cols) | {c: pick() for c in cols[1:]} | {cols[0]: i} for i in range(1, rows + 1)]
            for name, cols in COLUMNS.items()}


def delete_one_by_one(tables: dict[str, list[dict]], wanted: set) -> tuple[set, set, set]:
    """(rows that go, tables that forbid it, (table, row, column) to clear)."""
    gone, queue = set(), list(wanted)
    while queue:
        table, row = queue.pop()
        if (table, row) in gone:
            continue
        gone.add((table, row))
        queue += [(child, r[COLUMNS[child][0]]) for child, column, parent, rule in REFERENCES
                  if parent == table and rule == S.CASCADE for r in tables[child] if r[column] == row]
    left = [(rule, child, r[COLUMNS[child][0]], column) for child, column, parent, rule in REFERENCES if rule != S.CASCADE
            for r in tables[child] if (parent, r[column]) in gone and (child, r[COLUMNS[child][0]]) not in gone]
    return gone, {x[1] for x in left if x[0] == S.RESTRICT}, {x[1:] for x in left if x[0] == S.SET_NULL}


@pytest.mark.parametrize("seed", range(3))
def test_requests_match_the_model(spark, seed):
    rng = random.Random(seed)
    rows = made_up_tables(rng, 25)
    tables = {name: spark.createDataFrame([tuple(r[c] for c in cols) for r in rows[name]], ", ".join(f"{c} long" for c in cols))
              for name, cols in COLUMNS.items()}
    wanted = {i: {(rng.choice("abcd"), rng.randint(1, 25)) for _ in range(rng.randint(1, 3))} for i in range(40)}
    asked = [(i, *row) for i, several in wanted.items() for row in several]
    requests = spark.createDataFrame(asked + asked[:5] + [(0, "a", 999)], "request long, table_name string, row_id long")
    plan = D.plan_deletes(tables, REFERENCES, requests)
    judged = {r.request: (set(r.blocked_by), r.deleted_rows, r.cleared_rows) for r in plan.judged().collect()}
    free = None
    for i, several in wanted.items():
        gone, blocked, cleared = delete_one_by_one(rows, several)
        assert judged[i] == (blocked, 0 if blocked else len(gone), 0 if blocked else len({x[:2] for x in cleared}))
        free = i if not blocked and cleared else free
    if free is not None:
        gone, _, cleared = delete_one_by_one(rows, wanted[free])
        changed = D.apply_plan(tables, D.plan_deletes(tables, REFERENCES, requests.filter(f"request = {free}")))
        assert set(changed) == {x[0] for x in gone | cleared}
        for name, df in changed.items():
            key = COLUMNS[name][0]
            left = [tuple(None if (name, r[key], c) in cleared else r[c] for c in COLUMNS[name]) for r in rows[name] if (name, r[key]) not in gone]
            assert sorted(map(str, map(tuple, df.collect()))) == sorted(map(str, left))


def test_single_row_requests_match_reference_sql(spark, odd):
    assert_same(jobs.delete_requests(spark, odd), odd, reference_sql("delete_requests"))


def insert(spark, root: str, table: str, rows: list[dict]) -> None:
    """Publish made-up rows of one table; columns not given are NULL."""
    fields = S.warehouse_schema(table)
    df = spark.createDataFrame([tuple(r.get(f.name) for f in fields) for r in rows], fields)
    snapshots.write_snapshot(spark, root, {table: df}, snapshots.current_version(spark, root))


@pytest.fixture
def warehouse(spark, tmp_path) -> str:
    root = str(tmp_path / "warehouse")
    jobs.reset_warehouse(spark, root)
    insert(spark, root, "agents", [{"agent_id": i} for i in (1, 2, 3)])
    insert(spark, root, "clients", [{"client_id": i, "assigned_agent_id": 1 + i % 2} for i in range(1, 7)])
    insert(spark, root, "listings", [{"listing_id": 1, "agent_id": 2, "seller_client_id": 1}])
    insert(spark, root, "open_houses", [{"open_house_id": 1, "listing_id": 1, "agent_id": 1}])
    insert(spark, root, "open_house_attendees", [{"attendee_id": i, "open_house_id": 1, "client_id": i} for i in (2, 3)])
    return root


def request(spark, *rows: tuple[str, int]):
    return spark.createDataFrame(list(rows), "table_name string, row_id long")


def test_deletes_write_only_what_they_change(spark, warehouse):
    before = snapshots.current_version(spark, warehouse)
    (blocked,) = jobs.delete_rows(spark, warehouse, request(spark, ("agents", 1), ("agents", 2))).collect()
    assert (blocked.blocked_by, blocked.deleted_rows) == (["listings"], 0)
    assert snapshots.current_version(spark, warehouse) == before
    (done,) = jobs.delete_rows(spark, warehouse, request(spark, ("agents", 1), ("agents", 3))).collect()
    assert (done.blocked_by, done.deleted_rows, done.cleared_rows) == ([], 5, 3)
    after = snapshots.current_version(spark, warehouse)
    changed = {name for name in after.folders if after.folders[name] != before.folders.get(name)}
    assert changed == {"agents", "clients", "open_houses", "open_house_attendees"}
    clients = after.read(spark, warehouse, ["clients"])["clients"]
    assert {r.client_id: r.assigned_agent_id for r in clients.collect()} == {1: 2, 2: None, 3: 2, 4: None, 5: 2, 6: None}
    # The blocking listing can go together with its agent.
    (both,) = jobs.delete_rows(spark, warehouse, request(spark, ("agents", 2), ("listings", 1))).collect()
    assert both.deleted_rows == 2 and jobs.delete_rows(spark, warehouse, request(spark, ("agents", 2))).isEmpty()


def test_deletes_at_the_same_time_lose_nothing(spark, warehouse):
    with ThreadPoolExecutor(3) as pool:
        runs = [pool.submit(jobs.delete_rows, spark, warehouse, request(spark, ("clients", i))) for i in (4, 5, 6)]
        assert [r.result().first().deleted_rows for r in runs] == [1, 1, 1]
    left = snapshots.read_current(spark, warehouse, ["clients"])["clients"]
    assert sorted(r.client_id for r in left.collect()) == [1, 2, 3]
