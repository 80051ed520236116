"""Shortest-path shares, groups and critical vertices against plain searches."""

import random
from collections import defaultdict, deque

import pytest

from aerotrace.operators.centrality import betweenness
from aerotrace.operators.communities import communities
from aerotrace.operators.reachability import critical_vertices, strong_groups

EDGES = "src string, dst string, weight bigint"


def distances(edges, source, without=None):
    found, queue = {source: 0}, deque([source])
    while queue:
        one = queue.popleft()
        for other in edges[one] - {without}:
            if other not in found:
                found[other] = found[one] + 1
                queue.append(other)
    return found


def shortest_paths(edges, source, target):
    """All of them, one by one."""
    far, paths = distances(edges, source), [[source]]
    for step in range(far[target]):
        paths = [[*path, other] for path in paths for other in edges[path[-1]] if far[other] == step + 1]
    return [path for path in paths if path[-1] == target]


def random_graph(seed, vertices, links):
    random_ = random.Random(seed)
    pairs = {(f"v{random_.randrange(vertices)}", f"v{random_.randrange(vertices)}") for _ in range(links)}
    return sorted(pairs | {("v0", "v0"), ("lone", "lone")})


@pytest.mark.parametrize("seed, vertices, links", [(1, 12, 18), (2, 9, 30), (3, 16, 15)])
def test_random_graphs(spark, seed, vertices, links):
    pairs = random_graph(seed, vertices, links)
    table = spark.createDataFrame([(a, b, 3) for a, b in pairs], EDGES)
    out, both = defaultdict(set), defaultdict(set)
    for a, b in pairs:
        if a != b:
            out[a].add(b)
            both[a].add(b)
            both[b].add(a)
    names = sorted({name for pair in pairs for name in pair})

    shares, count = dict.fromkeys(names, 0.0), 0
    for source in names:
        for target in set(distances(out, source)) - {source}:
            paths, count = shortest_paths(out, source, target), count + 1
            for path in paths:
                for name in path[1:-1]:
                    shares[name] += 1 / len(paths)
    found = {row["id"]: row["betweenness"] for row in betweenness(table).collect()}
    assert found == pytest.approx({name: share / count for name, share in shares.items()})

    reach = {name: set(distances(out, name)) for name in names}
    assert {row["id"]: row["group"] for row in strong_groups(table).collect()} == {
        name: min(other for other in reach[name] if name in reach[other]) for name in names}

    expected = {}
    for name in names:
        rest, sizes = set(distances(both, name)) - {name}, []
        while rest:
            piece = set(distances(both, min(rest), without=name))
            rest -= piece
            sizes.append(len(piece))
        if len(sizes) > 1:
            expected[name] = (len(sizes), sum(sizes) - max(sizes))
    assert {row["id"]: (row["pieces"], row["cut_off"]) for row in critical_vertices(table).collect()} == expected


def test_graphs_without_edges_or_paths(spark):
    none = spark.createDataFrame([], EDGES)
    assert betweenness(none).count() == strong_groups(none).count() == critical_vertices(none).count() == 0
    one = spark.createDataFrame([("a", "a", 1)], EDGES)
    assert [tuple(row) for row in betweenness(one).collect()] == [("a", 0.0)]
    assert [tuple(row) for row in strong_groups(one).collect()] == [("a", "a")]


def modularity(weights, groups):
    """By its definition; ``weights`` has each pair of vertices once."""
    total, inside, held = sum(weights.values()), defaultdict(int), defaultdict(int)
    for (a, b), weight in weights.items():
        inside[groups[a]] += weight * (groups[a] == groups[b])
        held[groups[a]] += weight
        held[groups[b]] += weight
    return sum(inside[group] / total - (held[group] / (2 * total)) ** 2 for group in held)


@pytest.mark.parametrize("seed", [1, 2])
def test_no_single_change_improves_the_communities(spark, seed):
    random_ = random.Random(seed)
    names = [f"v{number:02}" for number in range(24)]
    edges = [(a, b, random_.randint(1, 9) * (8 if i // 6 == j // 6 else 1)) for i, a in enumerate(names)
             for j, b in enumerate(names) if random_.random() < 0.25]
    table = spark.createDataFrame([*edges, ("lone", "lone", 5)], EDGES)
    groups = {row["id"]: row["community"] for row in communities(table).collect()}
    assert groups.pop("lone") == "lone" and set(groups) == {name for a, b, _ in edges for name in (a, b)}
    assert all(group == min(name for name in groups if groups[name] == group) for group in groups.values())
    weights = defaultdict(int)
    for a, b, weight in edges:
        if a != b:
            weights[min(a, b), max(a, b)] += weight
    reached, labels = modularity(weights, groups), set(groups.values())
    moved = [groups | {name: label} for name in groups for label in [*labels, "new"]]
    joined = [{name: a if group == b else group for name, group in groups.items()} for a in labels for b in labels]
    assert max(modularity(weights, other) for other in moved + joined) <= reached + 1e-6
    assert reached >= modularity(weights, {name: int(name[1:]) // 6 for name in groups}) - 0.02
    assert groups == {row["id"]: row["community"] for row in communities(table).where("id <> 'lone'").collect()}
