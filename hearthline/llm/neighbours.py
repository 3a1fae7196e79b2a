"""Approximate nearest neighbours by cosine, with a navigable small-world graph per shard.

Vectors are dealt into shards of bounded size. Each shard gets a hierarchical
graph: every level holds about a sixteenth of the one below, and every vector
has links to near vectors that are nearer to it than to one another. The graph
is stored as flat arrays. Queries walk the graph of every shard in blocks, many
at a time, and the shards' best answers are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthline.llm.storage import written

SHARD_ROWS = 16_384
QUERY_ROWS = 16_384
LINKS = 24
CANDIDATES = 48
SHRINK = 16
BREADTH = 128
EXPAND = 4
BLOCK = 512


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length one; scaled first, so that no square over- or underflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def link_level(vectors: np.ndarray) -> np.ndarray:
    """Neighbour numbers of each vector of one level, ``LINKS`` per row, filled up with -1.

    From a vector's nearest candidates, those nearer to a link already chosen
    than to the vector are passed over, so links spread in all directions.
    Free places take links back from the vectors that chose it.
    """
    count, most = len(vectors), min(CANDIDATES, len(vectors) - 1)
    links = np.full((count, LINKS), -1, np.int32)
    if most < 1:
        return links
    for start in range(0, count, BLOCK):
        own = np.arange(start, min(start + BLOCK, count))
        near = vectors[own] @ vectors.T
        near[np.arange(len(own)), own] = -np.inf
        found = np.argpartition(-near, most - 1, axis=1)[:, :most]
        order = np.argsort(-np.take_along_axis(near, found, 1), axis=1, kind="stable")
        found = np.take_along_axis(found, order, 1)
        score = np.take_along_axis(near, found, 1)
        between = np.einsum("qid,qjd->qij", vectors[found], vectors[found])
        chosen = np.zeros(found.shape, bool)
        for i in range(most):
            rival = np.where(chosen, between[:, i], -np.inf).max(axis=1)
            chosen[:, i] = (score[:, i] >= rival) & (chosen.sum(axis=1) < LINKS * 2 // 3)
        row, place = np.nonzero(chosen)
        links[own[row], (np.cumsum(chosen, axis=1) - 1)[row, place]] = found[row, place]
    origin, slot = np.nonzero(links >= 0)
    target = links[origin, slot]
    order = np.argsort(target, kind="stable")
    origin, target = origin[order], target[order]
    used = (links >= 0).sum(axis=1)
    place = used[target] + np.arange(len(target)) - np.searchsorted(target, target)
    room = place < LINKS
    links[target[room], place[room]] = origin[room]
    return links


def build_graph(vectors: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flat arrays of a graph: members of all levels from the top, each level's end, and their links.

    Links are vector numbers; the lowest level comes last and holds every vector.
    """
    order = np.random.default_rng(seed).permutation(len(vectors)).astype(np.int32)
    sizes = [len(vectors)]
    while sizes[-1] > 4 * SHRINK:
        sizes.append(sizes[-1] // SHRINK)
    members = [np.sort(order[:n]) for n in reversed(sizes)]
    links = []
    for level in members:
        local = link_level(vectors[level])
        links.append(np.where(local >= 0, level[local], -1).astype(np.int32))
    return np.concatenate(members), np.cumsum([len(m) for m in members]), np.concatenate(links)


def search(vectors: np.ndarray, graph: tuple[np.ndarray, np.ndarray, np.ndarray], queries: np.ndarray,
           breadth: int = BREADTH) -> np.ndarray:
    """The ``breadth`` nearest vector numbers that each query's walk found, best first; -1 fills up."""
    members, ends, links = graph
    every = np.arange(len(queries))[:, None]
    begin, found = 0, np.zeros((len(queries), 0), np.int64)
    for level, end in enumerate(ends):
        last = level == len(ends) - 1
        width = breadth if last else 2 * EXPAND
        row = np.full(len(vectors), -1, np.int64)
        row[members[begin:end]] = np.arange(begin, end)
        beam = found if level else np.repeat(members[:end][None, :].astype(np.int64), len(queries), 0)
        beam = np.pad(beam, ((0, 0), (0, max(0, width - beam.shape[1]))), constant_values=-1)
        score = np.where(beam >= 0, np.einsum("qd,qmd->qm", queries, vectors[beam]), -np.inf)
        seen = np.zeros((len(queries), len(vectors) + 1), bool)
        seen[every, beam] = True
        done = beam < 0
        while True:
            order = np.argsort(-score, axis=1, kind="stable")[:, :width]
            beam, score, done = beam[every, order], score[every, order], done[every, order]
            if done.all():
                break
            pick = np.argsort(done, axis=1, kind="stable")[:, :EXPAND]
            fresh = ~done[every, pick]
            done[every, pick] = True
            step = np.where(fresh[:, :, None], links[row[beam[every, pick]]], -1).reshape(len(queries), -1).astype(np.int64)
            step[seen[every, step]] = -1
            step = np.sort(step, axis=1)
            step[:, 1:][step[:, 1:] == step[:, :-1]] = -1
            seen[every, step] = True
            near = np.full(step.shape, -np.inf)
            at = np.nonzero(step >= 0)
            near[at] = np.einsum("nd,nd->n", queries[at[0]], vectors[step[at]])
            beam, score = np.hstack([beam, step]), np.hstack([score, near])
            done = np.hstack([done, step < 0])
        found, begin = beam, end
    return found


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite components that are not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (vectors.select("vec_id", "embedding").filter("vec_id IS NOT NULL AND embedding IS NOT NULL")
            .filter(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def build_index(vectors: DataFrame, nearest: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard: its vectors, the ids that have them, and its graph, as flat arrays.

    Equal vectors are indexed once, with their ``nearest + 1`` smallest ids:
    of equal answers the smaller ids come first, so no other copy can be one.
    """
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = written(vectors.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= nearest + 1)
                       .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    sizes = distinct.groupBy(F.size("embedding").alias("width")).agg(F.ceil(F.count(F.lit(1)) / shard_rows).alias("shards"))
    dealt = (distinct.withColumn("width", F.size("embedding")).join(sizes, "width")
             .withColumn("shard", F.pmod(F.xxhash64("embedding"), "shards")).select("width", "shard", "ids", "embedding"))

    def run(table: pa.Table) -> pa.Table:
        original = _matrix(table.column("embedding"))
        members, ends, links = build_graph(unit(original).astype(np.float32))
        row = {"width": table.column("width")[0].as_py(), "shard": table.column("shard")[0].as_py(), "ids": table.column("ids").to_pylist(),
               "vectors": original.ravel(), "members": members, "ends": ends, "links": links.ravel()}
        return pa.table({name: [value] for name, value in row.items()}, schema=pa.schema([
            ("width", pa.int32()), ("shard", pa.int64()), ("ids", pa.list_(pa.list_(pa.int64()))), ("vectors", pa.list_(pa.float64())),
            ("members", pa.list_(pa.int32())), ("ends", pa.list_(pa.int64())), ("links", pa.list_(pa.int32()))]))

    return dealt.groupBy("width", "shard").applyInArrow(
        run, "width int, shard long, ids array<array<long>>, vectors array<double>, members array<int>, ends array<long>, links array<int>")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = 5, breadth: int = BREADTH,
                       shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``nearest`` rows of ``vectors`` to each of ``queries`` found: (query_id, rank, vec_id, score).

    Both tables have vec_id and embedding. A query's own id is no answer. The
    score is the cosine of the original vectors in double precision; ties go to
    the smaller vec_id, and with fewer candidates all are returned. Vectors
    that are null, zero, or hold a null or non-finite component take no part,
    nor do rows without an id; vectors of different lengths are never compared.
    Other columns are not read.
    """
    index = written(build_index(usable(vectors), nearest, shard_rows), "graph")
    asked = written(usable(queries).select(F.col("vec_id").alias("query_id"), "embedding", F.size("embedding").alias("width")), "queries")
    blocks = -(-asked.count() // query_rows) or 1
    keys = ["width", "shard", "block"]
    left = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = (asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
             .join(index.select("width", F.col("shard").alias("of_shard")), "width").withColumnRenamed("of_shard", "shard")
             .select(*keys, "query_id", "embedding"))

    def run(graph: pa.Table, asked: pa.Table) -> pa.Table:
        answers = [[], [], []]
        if graph.num_rows and asked.num_rows:
            flat = {name: graph.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)
                    for name in ("vectors", "members", "ends", "links")}
            ids = graph.column("ids")[0].as_py()
            original = flat["vectors"].reshape(len(ids), -1)
            known, points, names = unit(original), _matrix(asked.column("embedding")), asked.column("query_id").to_numpy()
            small, graph_arrays = known.astype(np.float32), (flat["members"], flat["ends"], flat["links"].reshape(-1, LINKS))
            for start in range(0, len(points), BLOCK):
                query = unit(points[start:start + BLOCK])
                found = search(small, graph_arrays, query.astype(np.float32), breadth)[:, :2 * nearest + 2]
                score = np.einsum("qd,qmd->qm", query, known[found])
                for name, row, near in zip(names[start:start + BLOCK].tolist(), found.tolist(), score.tolist(), strict=True):
                    for at, value in zip(row, near, strict=True):
                        for one in ids[at] if at >= 0 else ():
                            answers[0].append(name)
                            answers[1].append(one)
                            answers[2].append(value)
        return pa.table([pa.array(answers[0], pa.int64()), pa.array(answers[1], pa.int64()), pa.array(answers[2], pa.float64())],
                        ["query_id", "vec_id", "score"])

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.filter("query_id != vec_id").distinct().withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score"))
