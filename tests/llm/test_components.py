import random

from marketlens.llm.components import connected_components


def components(spark, pairs):
    edges = spark.createDataFrame([(max(p), min(p)) for p in pairs], "node long, lower long")
    return {row.node: row.component for row in connected_components(edges).collect()}


def test_long_path_and_random_graph(spark):
    order = list(range(60))
    random.Random(5).shuffle(order)
    assert components(spark, list(zip(order, order[1:]))) == {i: 0 for i in range(1, 60)}

    pairs = [(a, b) for a, b in ((random.Random(i).randrange(200), random.Random(-i - 1).randrange(200))
                                 for i in range(120)) if a != b]
    root = {i: i for i in range(200)}
    for _ in root:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    assert components(spark, pairs) == {i: r for i, r in root.items() if i != r}


def test_no_edges(spark):
    assert components(spark, []) == {}
