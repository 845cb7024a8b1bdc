"""Compare graph algorithms with brute-force results on worst cases for naive methods."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sheafline.operators import communities, distances, graphs, network
from sheafline.plans.network import jobs
from sheafline.sources.scratch import ScratchTables
from tests.support import model
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import papers, write_tables


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records one entry per intermediate table write."""
    save, writes = ScratchTables.save, []
    monkeypatch.setattr(
        ScratchTables, "save", lambda self, df: writes.append(1) or save(self, df)
    )
    return writes


def assert_depths(spark, edges):
    adjacency = defaultdict(lambda: defaultdict(list))
    for graph, parent, node in edges:
        adjacency[graph][parent].append(node)
    expected = [
        {"graph": graph, "node": node, "depth": depth}
        for graph in adjacency
        for node, depth in model.bfs_distances(
            None, adjacency[graph].__getitem__
        ).items()
        if node is not None
    ]
    edges_df = spark.createDataFrame(edges, "graph int, via int, node int")
    assert_same_rows(graphs.compute_depths(edges_df, ["graph"]), expected)


@pytest.mark.parametrize(
    "most_links", [0, 15, 1000], ids=["all large", "mixed", "all small"]
)
def test_depths_in_random_graphs(spark, monkeypatch, most_links):
    monkeypatch.setattr(graphs, "_MAX_LINKS_PER_TASK", most_links)
    choice = random.Random(5).choice
    edges = [
        (graph, choice([None, *range(size)]), choice(range(size)))
        for graph, size in enumerate([3, 6, 12, 30] * 100)
        for _ in range(choice([size, size * 3 // 2, size * 3]))
    ]
    assert_depths(spark, edges)


@pytest.mark.parametrize("most", [1000, 100_000], ids=["large", "small"])
def test_depths_on_long_path_with_cycles_and_shortcuts_take_few_passes(
    spark, monkeypatch, passes, most
):
    monkeypatch.setattr(graphs, "_MAX_LINKS_PER_TASK", most)
    length = 20_000
    path = [(None, 0), *itertools.pairwise(range(length))]
    back_edges = [(node + 3, node) for node in range(0, length - 3, 50)]
    shortcuts = [(node, node + 4) for node in range(20, length - 4, 50)]
    unreachable_cycle = [(-1, -2), (-2, -3), (-3, -1), (-3, 777)]
    assert_depths(
        spark,
        [(0, *edge) for edge in path + back_edges + shortcuts + unreachable_cycle],
    )
    assert len(passes) < 40


def test_depths_in_graphs_spanning_multiple_chunks(spark, monkeypatch, settings):
    monkeypatch.setattr(graphs, "_BATCHES_PER_CHUNK", 2)
    paths = [
        (size, node or None, node + 1) for size in range(40) for node in range(size)
    ]
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_depths(spark, paths)


def test_small_graphs_are_distributed_across_partitions(spark):
    edges_df = spark.range(60_000).selectExpr(
        "id div 3 AS graph", "nullif(id % 3, 0) AS via", "id % 3 + 1 AS node"
    )
    depths_df = graphs.compute_depths(edges_df, ["graph"]).where("depth = node")
    partition_sizes = [
        row["count"]
        for row in depths_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 60_000 / 4


def test_components_of_long_paths_converge_in_few_passes(spark, passes):
    edges_df = (
        spark.range(20_000)
        .where("id != 500")
        .select("id", F.col("id") + 1)
        .toDF("a", "b")
    )
    sizes_df = graphs.connected_components(edges_df).groupBy("component").count()
    assert sorted(row["count"] for row in sizes_df.collect()) == [501, 19_500]
    assert len(passes) < 40


def test_star_graph_converges_to_one_component_within_three_passes(spark, passes):
    star_df = (
        spark.range(1, 50_000).select("id", F.lit(0).cast("bigint")).toDF("a", "b")
    )
    assert (
        graphs.connected_components(star_df)
        .groupBy("component")
        .count()
        .first()["count"]
        == 50_000
    )
    assert len(passes) <= 3


@pytest.mark.parametrize("node_type", ["bigint", "string"])
def test_components_spanning_multiple_chunks(
    spark, monkeypatch, settings, passes, node_type
):
    monkeypatch.setattr(graphs, "_BATCHES_PER_CHUNK", 2)
    rng = random.Random(11)
    random_edges = [(rng.randrange(600), rng.randrange(600)) for _ in range(350)]
    edges = [edge for edge in random_edges if len(set(edge)) == 2]
    edges += itertools.pairwise(range(1000, 1500))
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)

    edges_df = spark.createDataFrame([*edges, (-1, -1)], "a bigint, b bigint")
    edges_df = edges_df.select(*(F.col(column).cast(node_type) for column in "ab"))
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        labels_df = graphs.connected_components(edges_df)
    members_df = labels_df.groupBy("component").agg(
        F.collect_list(F.col("node").cast("bigint"))
    )
    expected = {
        tuple(sorted(model.bfs_distances(node, neighbours.get))) for node in neighbours
    }
    assert sorted(tuple(sorted(nodes)) for _, nodes in members_df.collect()) == sorted(
        expected
    )
    assert 3 < len(passes) < 20


def make_skewed_edges():
    """Return bipartite adjacency sets where both sides share an ID range and low IDs are hubs."""
    rng = random.Random(13)
    weights = [1 / (rank + 1) for rank in range(120)]
    adjacency = defaultdict(set)
    for a, b in (rng.choices(range(120), weights, k=2) for _ in range(700)):
        adjacency[b].add(a)
    return adjacency


def compute_edge_marks(spark, adjacency, bundle_size, family_size):
    """Return each edge's four-cycle marks, grouping consecutive IDs into bundles and families."""
    edges_df = spark.createDataFrame(
        [(a, b) for b in adjacency for a in adjacency[b]], ["a", "node"]
    )
    bundled_df = edges_df.groupBy(
        "a",
        F.expr(f"node div {bundle_size} AS b"),
        F.expr(f"node div {family_size} AS family"),
    ).agg(F.bit_or(graphs.single_bit(F.col("node") % bundle_size)).alias("bits"))
    marks = defaultdict(set)
    for a, b, bits, mark in graphs.mark_four_cycles(bundled_df).collect():
        for bit_index in range(bundle_size):
            if bits >> bit_index & 1:
                marks[a, b * bundle_size + bit_index].add(mark)
    return marks


def test_edges_share_a_mark_iff_on_the_same_four_cycle(spark):
    adjacency = make_skewed_edges()
    marks = compute_edge_marks(spark, adjacency, bundle_size=1, family_size=1)
    for u, v in itertools.combinations(adjacency, 2):
        common_neighbours = adjacency[u] & adjacency[v]
        assert all(
            bool(marks[a, u] & marks[a, v]) == (len(common_neighbours) > 1)
            for a in common_neighbours
        )


@pytest.mark.parametrize(("bundle_size", "family_size"), [(5, 15), (64, 64)])
def test_bundling_yields_no_missing_or_spurious_four_cycles(
    spark, bundle_size, family_size
):
    adjacency = make_skewed_edges()
    cycle_edges = set()
    marks = compute_edge_marks(spark, adjacency, bundle_size, family_size)
    for u, v in itertools.permutations(adjacency, 2):
        common_neighbours = adjacency[u] & adjacency[v]
        if len(common_neighbours) > 1 and u // family_size != v // family_size:
            assert all(marks[a, u] & marks[a, v] for a in common_neighbours)
            cycle_edges |= {(a, u) for a in common_neighbours}
    assert set(marks) == cycle_edges


def test_two_hubs_with_the_same_neighbours_get_one_mark_per_edge(spark):
    edges_df = spark.range(200_000).selectExpr(
        "string(id % 2) AS a", "string(id div 2) AS b"
    )
    singleton_bundles_df = edges_df.selectExpr("*", "b AS family", "1L AS bits")
    assert graphs.mark_four_cycles(singleton_bundles_df).count() == 200_000


def test_surrogate_keys_stay_unique_when_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(graphs.F, "xxhash64", lambda key: F.col(key) % 5)
    keyed_df = graphs.with_surrogate_key(spark.range(100), "id", "number")
    assert keyed_df.select("number").distinct().count() == 100


def test_distances_on_long_path_take_few_passes(spark, tmp_path, passes):
    path = itertools.pairwise(f"author {i}" for i in range(5000))
    data_dir = write_tables(tmp_path, stored_papers=papers(*path, ["apart", "too"]))
    expected = model.collaboration_distance(data_dir)
    assert_same_rows(jobs.collaboration_distance(spark, data_dir), expected)
    assert len(passes) < 60


@pytest.mark.parametrize(
    "largest_tail", [10_000, 150, 0], ids=["at once", "later", "never"]
)
def test_distances_are_independent_of_tail_split_threshold(
    spark, tmp_path, monkeypatch, largest_tail
):
    monkeypatch.setattr(distances, "_RINGS_BETWEEN_CHECKS", 4)
    monkeypatch.setattr(distances, "_MAX_TAIL_MENTIONS", largest_tail)
    rng = random.Random(7)
    names = [f"author {i}" for i in range(600)]
    author_lists = [rng.sample(names, rng.choice([1, 2, 2, 3])) for _ in range(550)]
    data_dir = write_tables(tmp_path, stored_papers=papers(*author_lists))
    expected = model.collaboration_distance(data_dir)
    assert_same_rows(jobs.collaboration_distance(spark, data_dir), expected)


def test_later_bfs_levels_scan_fewer_mentions(spark, tmp_path, monkeypatch):
    relay_inputs = []
    monkeypatch.setattr(
        distances, "Relay", lambda df: relay_inputs.append(df) or network.Relay(df)
    )
    star = [["hub", f"guest {i}"] for i in range(100)]
    data_dir = write_tables(
        tmp_path, stored_papers=papers(*star, ["hub", "a"], "ab", "bc", "cd")
    )
    actual_df = jobs.collaboration_distance(spark, data_dir)
    assert_same_rows(actual_df, model.collaboration_distance(data_dir))
    assert relay_inputs[-1].count() < relay_inputs[0].count() / 10


def test_distances_from_explicit_origin(spark, tmp_path):
    data_dir = write_tables(tmp_path, stored_papers=papers("ab", "bc", "d"))
    actual = dict(jobs.collaboration_distance(spark, data_dir, origin="c").collect())
    assert actual == {"a": 2, "b": 1, "c": 0, "d": None}


def assert_ranks(spark, data_dir):
    rows = collect_rows(jobs.author_rank(spark, data_dir))
    scores = {row["author"]: row["score"] for row in rows}
    assert scores == pytest.approx(model.compute_exact_ranks(data_dir), rel=4e-4)
    counts = {
        author: len(author_sets)
        for author, author_sets in model.group_coauthors_by_author(data_dir).items()
    }
    assert {row["author"]: row["n_papers"] for row in rows} == counts


def test_ranks_are_close_to_the_exact_solution(spark, any_dir):
    assert_ranks(spark, any_dir)


def test_ranks_with_a_sharded_hub_and_a_long_tail(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(network, "_PAPERS_PER_SHARD", 50)
    star = [["hub", f"guest {i}"] for i in range(800)]
    tail = itertools.pairwise(["hub", *(f"far {i}" for i in range(200))])
    assert_ranks(
        spark, write_tables(tmp_path, stored_papers=papers(*star, *tail, ["alone"]))
    )


def test_recovers_planted_communities(spark, tmp_path):
    rng = random.Random(3)
    groups = [[f"group {g} member {m}" for m in range(8)] for g in range(25)]
    intra_group = [
        rng.sample(group, rng.randint(2, 4)) for group in groups for _ in range(25)
    ]
    inter_group = [[a[0], b[1]] for a, b in itertools.pairwise(groups)]
    data_dir = write_tables(
        tmp_path, stored_papers=papers(*intra_group, *inter_group, ["alone", " "], [])
    )

    actual = defaultdict(list)
    for row in collect_rows(jobs.author_communities(spark, data_dir).orderBy("author")):
        actual[row["community"], row["community_size"]].append(row["author"])
    assert actual == {(group[0], len(group)): group for group in [*groups, ["alone"]]}


def test_community_detection_iterates_until_modularity_converges(
    spark, sample_dir, monkeypatch
):
    modularity, scores = communities._modularity, []

    def record_modularity(*args):
        scores.append(modularity(*args))
        return scores[-1]

    monkeypatch.setattr(communities, "_modularity", record_modularity)
    jobs.author_communities(spark, sample_dir)
    *gains, last_gain = (after - before for before, after in itertools.pairwise(scores))
    assert min(gains) > 0.001 >= last_gain


def test_communities_are_converged_connected_modular_and_deterministic(
    spark, sample_dir, settings
):
    rows = collect_rows(jobs.author_communities(spark, sample_dir))
    community = {row["author"]: row["community"] for row in rows}
    bylines_by_author = model.group_coauthors_by_author(sample_dir)
    sizes = {row["community"]: row["community_size"] for row in rows}
    assert len(rows) == len(bylines_by_author)

    internal_weight = 0
    volumes = Counter()
    pair_weights = Counter()
    for author, bylines in bylines_by_author.items():
        for coauthors in (byline - {author} for byline in bylines if len(byline) > 1):
            volumes[community[author]] += 1
            internal_weight += sum(
                community[coauthor] == community[author] for coauthor in coauthors
            ) / len(coauthors)
            for coauthor in coauthors:
                pair_weights[community[author], community[coauthor]] += 1 / len(
                    coauthors
                )
    total_weight = volumes.total()
    for (small, large), weight in pair_weights.items():
        if small != large and volumes[small] <= volumes[large]:
            assert weight / volumes[small] - volumes[large] / total_weight <= 0.0501

    def get_community_neighbours(author):
        return {
            a
            for byline in bylines_by_author[author]
            for a in byline
            if community[a] == community[author]
        }

    assert all(
        len(model.bfs_distances(name, get_community_neighbours)) == size
        for name, size in sizes.items()
    )
    assert (
        internal_weight / total_weight
        - sum((volume / total_weight) ** 2 for volume in volumes.values())
        > 0.9
    )

    with settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    ):
        assert_same_rows(jobs.author_communities(spark, sample_dir), rows)


def test_network_tables_are_not_broadcast(spark, tmp_path, monkeypatch, capsys):
    save = ScratchTables.save
    monkeypatch.setattr(
        ScratchTables, "save", lambda self, df: df.explain() or save(self, df)
    )
    data_dir = write_tables(
        tmp_path, stored_papers=papers(["a", "b", "c"], ["c", "d"], ["d", "e"])
    )
    communities_df = jobs.author_communities(spark, data_dir)
    assert len(communities_df.collect()) == 5
    communities_df.explain()
    plans = capsys.readouterr().out
    assert "Join" in plans
    assert "BroadcastExchange" not in plans
