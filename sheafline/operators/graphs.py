"""Graph algorithms that scale to long paths and high-degree nodes."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheafline.operators.skew import skew_join, skew_join_without_broadcast
from sheafline.session import get_shuffle_partitions
from sheafline.sources.scratch import ScratchTables, materialize

# Number of Arrow batches a task holds in memory at once (one million edges by default).
_BATCHES_PER_CHUNK = 100

# Graphs with more edges than this are never processed by a single task.
_MAX_LINKS_PER_TASK = 100_000


def with_surrogate_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add column ``name``, a deterministic 64-bit surrogate key for the unique column ``key``.

    The surrogate key is a hash of ``key``, with the low bits used to resolve hash collisions.
    """
    bucket = F.shiftleft(F.xxhash64(key), 8)
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(key))
    keyed = df.withColumn("_bucket", bucket).withColumn(name, F.col("_bucket") + rank)
    return keyed.drop("_bucket")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``.

    A component is identified by one of its nodes. Each iteration merges every node into the
    lowest-hash node it is known to be connected to. As in randomised contraction (Bögeholz, Brand
    and Todor, 2020), hashing shrinks even a path graph by a constant fraction, so the number of
    iterations is logarithmic. The hash order is fixed, so a hub acquires a very low hash in one
    iteration and absorbs its neighbours in the next. Nodes with only self-loops are omitted.
    """
    scratch = ScratchTables(edges.sparkSession, "components")
    mappings: list[DataFrame] = []
    while True:
        non_loops = edges.where(F.col("a") != F.col("b"))
        canonical = non_loops.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = scratch.save(canonical.distinct())
        if edges.isEmpty():
            break
        mappings.append(scratch.save(_find_min_hash_targets(edges)))
        for side in "ab":
            mapped = skew_join_without_broadcast(
                edges, mappings[-1].withColumnRenamed("node", side), [side]
            )
            edges = mapped.withColumn(side, F.col("target")).drop("target")

    # Compose the mappings in reverse, smallest graph first, to keep all but the last joins small.
    labels = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        target_labels = labels.withColumnRenamed("node", "target")
        joined = skew_join_without_broadcast(mapping, target_labels, ["target"], "left")
        labels = joined.select(
            "node", F.coalesce("component", "target").alias("component")
        )
    return labels


def _find_min_hash_targets(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the lowest-hash ``target`` reachable within a single chunk of edges.

    In the worst case this is its lowest-hash neighbour. As the graph contracts, longer paths fit
    within a chunk, which avoids many small iterations at the end.
    """
    batches_per_chunk = _BATCHES_PER_CHUNK

    def find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        root = np.arange(n_nodes)
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        return root

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            endpoints = pa.concat_arrays(
                [batch[side] for side in "ab" for batch in chunk]
            )
            node_ids, hashes = endpoints.flatten()
            # Dictionary-encode in hash order so that a lower index means a lower hash.
            hash_order = np.argsort(hashes.to_numpy())
            encoded = node_ids.take(hash_order).dictionary_encode()
            nodes = encoded.dictionary
            indices = np.empty_like(hash_order)
            indices[hash_order] = encoded.indices.to_numpy()
            targets = find_component_roots(len(nodes), *indices.reshape(2, -1))
            yield pa.record_batch({"node": nodes, "target": nodes.take(targets)})

    endpoint_columns = (
        F.struct(F.col(side).alias("node"), F.xxhash64(side)).alias(side)
        for side in "ab"
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.select(*endpoint_columns)
        .mapInArrow(contract_partition, f"node {node_type}, target {node_type}")
        .groupBy("node")
        .agg(F.min_by("target", F.xxhash64("target")).alias("target"))
    )


def single_bit(place: Column) -> Column:
    """Return a 64-bit mask with only the bit at position ``place`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place.cast("int"))


def mark_four_cycles(edges: DataFrame) -> DataFrame:
    """Mark the edges of a bipartite graph that lie on a 4-cycle.

    The nodes on one side are packed into bundles of up to 64. Each row connects node ``a`` to the
    nodes of bundle ``b`` selected by the bitmask ``bits``, and ``(a, b)`` must be unique. Each
    bundle belongs to a ``family``; cycles within a single family are ignored.

    Returns ``a``, ``b``, ``bits`` and ``mark``, a 64-bit hash. Two edges of a node share a mark if
    their other endpoints have a second common neighbour, and only such edges are marked. Each
    cycle is searched only from its highest-degree vertex (Chiba and Nishizeki, 1985), so the cost
    of a row is the smaller of its endpoints' degrees, and the lower-degree neighbours of a hub are
    never paired with each other.
    """

    def vertex_struct(side: str, family: str) -> Column:
        fields = {
            "degree": F.col(f"degree_{side}"),
            "side": F.lit(side),
            "name": F.col(side),
        }
        fields["family"] = F.col(family)
        return F.struct(*(value.alias(name) for name, value in fields.items())).alias(
            side
        )

    ranked = edges
    for side in "ab":
        degrees = edges.groupBy(side).agg(F.count("*").alias(f"degree_{side}"))
        ranked = skew_join(ranked, degrees.where(F.col(f"degree_{side}") > 1), [side])
    ranked = ranked.select(
        vertex_struct("a", family="a"), vertex_struct("b", family="family"), "bits"
    )
    ranked = materialize(ranked, "ranked-edges")

    oriented = ranked.select(F.least("a", "b"), F.greatest("a", "b"), "bits")
    symmetric = ranked.toDF("middle", "far", "far_bits").union(
        ranked.select("b", "a", "bits")
    )
    wedges = skew_join(
        symmetric, oriented.toDF("middle", "top", "top_bits"), ["middle"]
    ).where(
        (F.col("far") < F.col("top")) & (F.col("far.family") != F.col("top.family"))
    )
    middle_is_bundle = F.col("middle.side") == "b"
    common_bits = F.col("top_bits").bitwiseAND(F.col("far_bits"))
    wedges = wedges.where(~middle_is_bundle | (common_bits != 0))
    has_two_families = (F.min("middle.family") < F.max("middle.family")).alias(
        "has_two"
    )
    closed_pairs = wedges.groupBy("top", "far").agg(has_two_families).where("has_two")
    wedges = materialize(
        skew_join(wedges, closed_pairs, ["top", "far"], "left_semi"), "half-squares"
    )

    cycle_wedges = wedges.where(middle_is_bundle).withColumns(
        {"top_bits": common_bits, "far_bits": common_bits}
    )
    cycle_wedges = cycle_wedges.unionByName(
        _find_cross_bundle_cycles(wedges.where(~middle_is_bundle))
    )

    def edge_struct(endpoint: str) -> Column:
        outer = F.col(f"{endpoint}.name")
        middle = F.col("middle.name")
        return F.struct(
            F.when(middle_is_bundle, outer).otherwise(middle).alias("a"),
            F.when(middle_is_bundle, middle).otherwise(outer).alias("b"),
            F.col(f"{endpoint}_bits").alias("bits"),
        )

    mark = F.xxhash64("top", "far").alias("mark")
    return cycle_wedges.select(
        F.inline(F.array(edge_struct("top"), edge_struct("far"))), mark
    )


def _find_cross_bundle_cycles(wedges: DataFrame) -> DataFrame:
    """Restrict two-edge paths between bundles to bits also connected by a second ``middle``."""
    all_bits = F.transform(F.sequence(F.lit(0), F.lit(63)), single_bit)
    set_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(F.col("top_bits")) != 0)
    node_window = Window.partitionBy("top", "far", "top_bits")
    preceding_window = node_window.orderBy("middle").rowsBetween(
        Window.unboundedPreceding, -1
    )
    far_bits = F.col("far_bits")
    return (
        wedges.withColumn("top_bits", F.explode(set_bits))
        .withColumn(
            "again", far_bits.bitwiseAND(F.bit_or(far_bits).over(preceding_window))
        )
        .withColumn(
            "far_bits", far_bits.bitwiseAND(F.bit_or("again").over(node_window))
        )
        .where(far_bits != 0)
        .groupBy("top", "far", "middle")
        .agg(*(F.bit_or(name).alias(name) for name in ("top_bits", "far_bits")))
    )


def compute_depths(edges: DataFrame, scope: list[str]) -> DataFrame:
    """Compute ``depth``, the shortest-path distance from the source to each reachable ``node``.

    Edges are directed from ``via`` to ``node``, and a null ``via`` denotes the source. Each
    distinct value of the ``scope`` columns identifies a separate graph.

    Nearly all graphs are small enough to search in memory after a single shuffle. Edges are
    counted first so that only oversized graphs use the iterative distributed algorithm.
    """
    edges = edges.select(*scope, "via", "node").distinct()
    edge_counts = edges.groupBy(*scope).count()
    large_graphs = materialize(
        edge_counts.where(F.col("count") > _MAX_LINKS_PER_TASK), "large-graphs"
    )
    if large_graphs.isEmpty():
        return compute_depths_in_memory(edges, scope)
    small_graph_depths = compute_depths_in_memory(
        skew_join(edges, large_graphs, scope, "left_anti"), scope
    )
    return small_graph_depths.union(
        _compute_depths_by_pointer_jumping(
            skew_join(edges, large_graphs, scope, "left_semi"), scope
        )
    )


def compute_depths_in_memory(edges: DataFrame, scope: list[str]) -> DataFrame:
    """Variant of :func:`compute_depths` for graphs that are each known to fit in a task's memory.

    Each task runs breadth-first search on many graphs at once, with one vectorized step per level.
    """
    schema = edges.select(
        *scope, "node", F.lit(None).cast("bigint").alias("depth")
    ).schema
    batches_per_chunk = _BATCHES_PER_CHUNK

    def factorize(values: pa.ChunkedArray) -> np.ndarray:
        """Encode distinct values as integers starting at 1, and null as 0."""
        indices = values.combine_chunks().dictionary_encode().indices
        return indices.fill_null(-1).to_numpy().astype(np.int64) + 1

    def assign_graph_ids(chunk: pa.Table) -> np.ndarray:
        boundaries = [np.diff(factorize(chunk[name]), prepend=-1) for name in scope]
        return np.cumsum(np.any(boundaries, axis=0))

    def breadth_first_search(chunk: pa.Table) -> pa.Table:
        codes = factorize(pa.chunked_array(chunk["via"].chunks + chunk["node"].chunks))
        scoped_codes = np.tile(assign_graph_ids(chunk), 2) * (len(codes) + 1) + codes
        src, dst = np.unique(scoped_codes, return_inverse=True)[1].reshape(2, -1)
        src_order = np.argsort(src)
        offsets = np.searchsorted(src[src_order], np.arange(len(codes) + 1))

        edge_depths = np.zeros(len(chunk), np.int64)
        visited = np.zeros(len(codes), bool)
        frontier = np.flatnonzero(codes[: len(chunk)] == 0)
        depth = 0
        while len(frontier := frontier[~visited[dst[frontier]]]):
            reached, first_indices = np.unique(dst[frontier], return_index=True)
            depth += 1
            visited[reached], edge_depths[frontier[first_indices]] = True, depth
            out_degrees = offsets[reached + 1] - offsets[reached]
            shifts = np.repeat(
                offsets[reached + 1] - np.cumsum(out_degrees), out_degrees
            )
            frontier = src_order[shifts + np.arange(len(shifts))]
        result = chunk.drop_columns("via").append_column("depth", [edge_depths])
        return result.filter(edge_depths > 0)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        while next_batches := list(islice(batches, batches_per_chunk)):
            chunk = pa.Table.from_batches(carryover + next_batches)
            # Hold back the last graph, which may continue in the next batch.
            last_graph_start = int(assign_graph_ids(chunk).argmax())
            if last_graph_start:
                yield from breadth_first_search(chunk[:last_graph_start]).to_batches()
            carryover = chunk[last_graph_start:].to_batches()
        if carryover:
            yield from breadth_first_search(
                pa.Table.from_batches(carryover)
            ).to_batches()

    return (
        edges.select(*scope, "via", "node")
        .repartition(get_shuffle_partitions(edges.sparkSession), *scope)
        .sortWithinPartitions(*scope)
        .mapInArrow(search_partition, schema)
    )


def _compute_depths_by_pointer_jumping(edges: DataFrame, scope: list[str]) -> DataFrame:
    """Variant of :func:`compute_depths` for graphs of any size, with few iterations on long paths.

    Each node stores its incoming paths as ``(via, steps)`` pairs. If ``via`` has a single incoming
    path, the two are concatenated, which doubles the distance covered in each iteration. Cycles
    collapse to self-loops and are dropped. Parallel branches collapse to paths from the same node,
    of which the shortest is kept. Where cycles have multiple entry points and cannot collapse,
    known depths are propagated until convergence.
    """
    scratch = ScratchTables(edges.sparkSession, "depths")
    via, steps = F.col("via"), F.col("steps")
    paths = edges.select(*scope, "node", "via", F.lit(1).cast("bigint").alias("steps"))
    max_path_length, previous_state = None, None
    while True:
        paths = scratch.save(
            paths.where(~via.eqNullSafe(F.col("node")))
            .groupBy(*scope, "node", "via")
            .agg(F.min(steps).alias("steps"))
        )
        n_paths, n_unresolved, checksum = paths.agg(
            F.count("*"), F.count(via), F.bit_xor(F.xxhash64(*paths.columns))
        ).first()
        if n_unresolved == 0 or (n_paths, checksum) == previous_state:
            return paths.where(via.isNull()).select(
                *scope, "node", steps.alias("depth")
            )
        previous_state = (n_paths, checksum)
        # Cap the length, or paths in a cycle unreachable from the source would grow forever.
        max_path_length = max_path_length or n_paths
        paths = _extend_paths(paths, scope).where(steps <= max_path_length)


def _extend_paths(paths: DataFrame, scope: list[str]) -> DataFrame:
    """Extend each path towards the source using the known paths into its ``via`` node."""
    via, steps = F.col("via"), F.col("steps")
    upstream = (
        paths.groupBy(*scope, "node")
        .agg(
            F.count("*").alias("n_routes"),
            F.max(via).alias("only_via"),
            F.max(steps).alias("only_steps"),
            F.min(F.when(via.isNull(), steps)).alias("known_depth"),
        )
        .withColumnRenamed("node", "via")
    )

    def path_struct(origin: Column, length: Column) -> Column:
        return F.struct(origin.alias("via"), length.alias("steps"))

    candidates = F.when(
        F.col("n_routes") == 1,
        F.array(path_struct(F.col("only_via"), steps + F.col("only_steps"))),
    ).otherwise(
        F.array(
            path_struct(via, steps),
            path_struct(F.lit(None), steps + F.col("known_depth")),
        )
    )
    unresolved = skew_join(paths.where(via.isNotNull()), upstream, [*scope, "via"])
    extended = unresolved.select(*scope, "node", F.inline(candidates)).where(
        steps.isNotNull()
    )
    return paths.where(via.isNull()).union(extended)
