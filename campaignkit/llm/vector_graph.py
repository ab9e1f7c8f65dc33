"""Approximate nearest neighbours over a graph built by NN-descent.

The graph links each vector to near ones. It starts from vectors that fall on
the same side of random planes and is improved in rounds: neighbours of one
vector are likely neighbours of each other, so each round brings the
neighbours of every vector together, compares them, and keeps the nearest links
found, until hardly any link is new. Queries walk the graph greedily: from
their own place in it and a few entry points elsewhere, always on from
the nearest vectors seen that have not been left yet, until none is left among
the best.

Equal vectors share one node, so many copies of one vector cannot fill each
other's neighbour lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignkit.llm.staging import stage
from campaignkit.llm.vector_blocks import as_matrix, rows_in_blocks, usable_vectors

DEGREE = 24           # links kept per vector, and again as many of those that point at it
SETTLED = 0.01        # share of new links in a round after which the graph is done
START_ROWS = 256      # vectors compared with each other for the first graph
START_ORDERS = 8      # sets of random planes for the first graph
START_OFFERS = 12     # nearest others that each vector takes from each of these
PLANES = 24
OFFERS = 6            # nearest others that each vector takes from one meeting
ENTRIES = 512         # vectors at which any search can begin, besides the query's own
BEAM = 192            # best vectors remembered per query
STEPS = 48            # of these left for their neighbours at once

LINK = "a long, b long, distance double, new boolean"


def _nearest(ids: np.ndarray, vectors: np.ndarray, count: int, new: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """Each vector's ``count`` nearest others of a group, by squared distance;
    with ``new``, only pairs of which at least one is new."""
    norms = np.einsum("ij,ij->i", vectors, vectors)
    distance = norms[:, None] + norms - 2 * vectors @ vectors.T
    np.fill_diagonal(distance, np.inf)
    if new is not None:
        distance[np.ix_(~new, ~new)] = np.inf
    count = min(count, len(ids) - 1)
    near = np.argpartition(distance, count - 1, axis=1)[:, :count] if count else np.empty((len(ids), 0), int)
    row, near = np.repeat(np.arange(len(ids)), count), near.ravel()
    met = np.isfinite(distance[row, near])
    row, near = row[met], near[met]
    # From the differences, so that a pair has the same distance wherever it meets.
    exact = ((vectors[row] - vectors[near]) ** 2).sum(axis=1)
    return {"a": ids[row], "b": ids[near], "distance": exact, "new": np.ones(len(row), bool), "row": row}


def _links(found: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: np.concatenate([f[k] for f in found]) for k in ("a", "b", "distance", "new")})


def _meet_in_order(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for block in rows_in_blocks(batches, rows):
        order = block["order"].to_numpy()
        ends = [0, *np.flatnonzero(np.diff(order)) + 1, len(order)]  # no vector meets itself
        ids, vectors = block["id"].to_numpy(), as_matrix(block["vector"])
        yield _links([_nearest(ids[i:j], vectors[i:j], START_OFFERS) for i, j in zip(ends, ends[1:])])


def _meet_at_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups, found = batch.column("members"), []
        ends, members = groups.offsets.to_numpy(), groups.values
        ids, vectors = members.field("b").to_numpy(), as_matrix(members.field("vector"))
        reach, new = members.field("reach").to_numpy(), members.field("new").to_numpy(zero_copy_only=False)
        for i, j in zip(ends, ends[1:]):
            offers = _nearest(ids[i:j], vectors[i:j], OFFERS, new[i:j])
            better = offers["distance"] < reach[i:j][offers["row"]]
            found.append({k: v[better] for k, v in offers.items()})
        if found:
            yield _links(found)


def _closest(links: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest ends of each start. Repeated links count once, and
    as new only if each of them is."""
    ends = F.array_sort(F.collect_set(F.struct("distance", "b", "new")))  # known before new
    once = F.transform(F.array(ends), lambda e: F.slice(F.filter(e, lambda x, i: (i == 0) | (F.get(e, i - 1)["b"] != x["b"])), 1, count))
    return links.groupBy("a").agg(F.get(once, 0).alias("near")).select("a", F.explode("near").alias("n")).select("a", "n.b", "n.distance", "n.new")


def _both_ways(links: DataFrame) -> DataFrame:
    """Links and, per vector, the nearest of those that point at it."""
    order = Window.partitionBy("b").orderBy("distance", "a")
    back = links.withColumn("n", F.row_number().over(order)).where(F.col("n") <= DEGREE)
    return (links.select("a", "b", "new").unionByName(back.select(F.col("b").alias("a"), F.col("a").alias("b"), "new"))
            .groupBy("a", "b").agg(F.max("new").alias("new")))


def build_graph(nodes: DataFrame, start_rows: int = START_ROWS, settled: float = SETTLED, seed: int = 0) -> DataFrame:
    """(a, neighbours): ids of near vectors for each row of ``nodes`` (id,
    vector), whose vectors all differ. A single vector has no row. Neighbours
    are brought together until at most the share ``settled`` of all links is
    new; links only ever get shorter, so that point comes. Neighbours that were
    together before are not compared again, so a round takes less the more of
    the graph has settled."""
    first = nodes.select(F.size("vector")).first()
    size = first[0] if first else 1
    planes = np.random.default_rng(seed).standard_normal((START_ORDERS, size, PLANES))

    @F.arrow_udf("array<long>")
    def sides(vectors: pa.Array) -> pa.Array:
        """On which sides of the planes of each order a vector lies, the first plane first."""
        codes = (np.einsum("ij,ojp->iop", as_matrix(vectors), planes) > 0) @ (1 << np.arange(PLANES)[::-1])
        return pa.array(list(codes), pa.list_(pa.int64()))

    ordered = (nodes.withColumn("sides", sides("vector")).select("id", "vector", F.posexplode("sides").alias("order", "side"))
               .repartitionByRange("order", "side", "id").sortWithinPartitions("order", "side", "id").select("id", "vector", "order"))
    links = stage(_closest(ordered.mapInArrow(lambda b: _meet_in_order(b, start_rows), LINK), DEGREE), "graph")
    while True:
        count, new = links.agg(F.count("*"), F.count_if("new")).first()
        if new <= settled * count:
            break
        around = _both_ways(links)
        moved = around.where("new").select("a").distinct()
        around = around.join(moved, "a", "left_semi").unionByName(moved.select("a", F.col("a").alias("b"), F.lit(False).alias("new")))
        # Only links shorter than a vector's longest are news to it.
        reach = links.groupBy("a").agg(F.when(F.count("*") < DEGREE, float("inf")).otherwise(F.max("distance")).alias("reach"))
        members = nodes.join(reach, nodes["id"] == reach["a"]).select(F.col("id").alias("b"), "vector", "reach")
        meetings = (around.join(members, "b").groupBy("a").agg(F.collect_list(F.struct("b", "vector", "reach", "new")).alias("members"))
                    .select("members"))
        known = links.withColumn("new", F.lit(False))
        links = stage(_closest(known.unionByName(meetings.mapInArrow(_meet_at_nodes, LINK)), DEGREE), "graph")
    return stage(_both_ways(links).groupBy("a").agg(F.collect_list("b").alias("neighbours")), "graph")


def _distance() -> Column:
    @F.arrow_udf("double")
    def euclidean(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(np.sqrt(((as_matrix(left) - as_matrix(right)) ** 2).sum(axis=1)))
    return euclidean("query_vector", "vector")


def search_graph(graph: DataFrame, nodes: DataFrame, queries: DataFrame, seed: int = 0) -> DataFrame:
    """(query_id, node, distance): up to ``BEAM`` near nodes for each row of
    ``queries`` (query_id, query_vector, own_node), by Euclidean distance. A
    search begins at the query's own node, because tight clusters can be islands
    in the graph, and at the nearest of ``ENTRIES`` nodes drawn at random."""
    entries = nodes.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(ENTRIES).toPandas()
    entry_ids, entry_vectors = entries["id"].to_numpy(), np.array(entries["vector"].tolist(), float)

    @F.arrow_udf("array<long>")
    def nearest_entries(vectors: pa.Array) -> pa.Array:
        v = as_matrix(vectors)
        distance = (entry_vectors ** 2).sum(axis=1) - 2 * v @ entry_vectors.T
        return pa.array(list(entry_ids[np.argsort(distance, axis=1)[:, :STEPS // 2]]), pa.list_(pa.int64()))

    def measured(pairs: DataFrame) -> DataFrame:
        return (pairs.join(nodes.withColumnRenamed("id", "node"), "node").join(queries, "query_id")
                .select("query_id", "node", _distance().alias("distance"), F.lit(False).alias("left")))

    best = Window.partitionBy("query_id").orderBy("distance", "node")
    if not len(entries):
        return queries.select("query_id", F.col("query_id").alias("node"), F.lit(0.0).alias("distance")).limit(0)
    begun = (queries.select("query_id", F.explode(nearest_entries("query_vector")).alias("node"))
             .unionByName(queries.select("query_id", F.col("own_node").alias("node"))))
    beam = stage(measured(begun.distinct()), "search")
    while True:
        turn = F.row_number().over(Window.partitionBy("query_id", "left").orderBy("distance", "node"))
        beam = beam.withColumn("leaves", ~F.col("left") & (turn <= STEPS))
        leaving = beam.where("leaves")
        if leaving.isEmpty():
            return beam.select("query_id", "node", "distance")
        reached = (leaving.join(graph, leaving["node"] == graph["a"]).select("query_id", F.explode("neighbours").alias("node")).distinct()
                   .join(beam.select("query_id", "node"), ["query_id", "node"], "left_anti"))
        beam = (beam.select("query_id", "node", "distance", (F.col("left") | F.col("leaves")).alias("left")).unionByName(measured(reached))
                .withColumn("place", F.row_number().over(best)).where(F.col("place") <= BEAM).drop("place"))
        beam = stage(beam, "search")


def _neighbours_of_one_length(vectors: DataFrame, asking: DataFrame, k: int) -> DataFrame:
    """The result of ``nearest_neighbours`` for the rows of ``asking`` among
    ``vectors`` (both id, vector), all of one length."""
    # Of equal vectors only the first k + 1 ids can be among the nearest. They
    # are found in two steps, so that no task gets all copies of one vector.
    def first_ids(members: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("id")
        return members.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1).drop("n")

    salted = vectors.distinct().withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(256)))
    members = first_ids(first_ids(salted, "vector", "salt"), "vector")
    members = stage(members.withColumn("node", F.min("id").over(Window.partitionBy("vector"))).select("node", "id", "vector"), "vectors")
    nodes = stage(members.where("id = node").select("id", "vector").dropDuplicates(["id"]), "nodes")
    queries = stage(asking.join(members.groupBy("vector").agg(F.min("node").alias("own_node")), "vector")
                    .select(F.col("id").alias("query_id"), F.col("vector").alias("query_vector"), "own_node"), "queries")
    found = search_graph(build_graph(nodes), nodes, queries)
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.join(members.select("node", F.col("id").alias("vec_id")), "node").where("vec_id <> query_id")
            .select("query_id", "vec_id", F.col("distance").alias("score")).withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours(table: DataFrame, is_query: Column, k: int, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id, score: for each row of ``table`` that
    ``is_query`` holds for, the ``k`` nearest other rows found, or all if there
    are fewer. The score is the Euclidean distance in double precision; ties go
    to the smaller id. Vectors are compared with those of their own length, over
    one graph per length. Rows without an id or with a vector that is null, all
    zeros, or holds null or non-finite components take no part."""
    chosen = table.select(F.col(id_column), F.col(vector_column), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    asked = chosen.where("is_query").select(F.col(id_column).cast("long").alias("id")).distinct()
    vectors = stage(usable_vectors(chosen, id_column, vector_column).where(F.exists("vector", lambda x: x != 0)), "vectors")
    asking = stage(vectors.join(asked, "id", "left_semi").groupBy("id").agg(F.min("vector").alias("vector")), "queries")
    length = F.size("vector")
    shared = vectors.groupBy(length.alias("length")).count().where("count > 1")
    lengths = [r.length for r in shared.join(asking.select(length.alias("length")), "length", "left_semi").orderBy("length").collect()]
    return reduce(DataFrame.unionByName, [_neighbours_of_one_length(vectors.where(length == n), asking.where(length == n), k) for n in lengths or [0]])
