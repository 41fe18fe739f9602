import numpy as np
import pytest
from datasets import sf
from marketlens.llm import embedding_dedup
from odd_rows import by_id


def expected(rows, threshold=0.98):
    sound = {i: np.array(v, float) for i, v, label in rows if label is not None and v and None not in v
             and np.isfinite(v).all() and np.any(v)}
    label_of = {i: label for i, _, label in rows}
    links = {i: set() for i, _, _ in rows}
    for i, a in sound.items():
        for j, b in sound.items():
            if i != j and label_of[i] == label_of[j] and len(a) == len(b):
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= threshold:
                    links[i].add(j)
    root = {i: i for i in links}
    for _ in root:
        for i, near in links.items():
            root[i] = min([root[i], *(root[j] for j in near)])
    return {i: (len(links[i]), root[i], root[i] == i) for i in links}


def found(df):
    return {i: (row["n_links"], row["component_id"], row["kept"]) for i, row in by_id(df, "vec_id").items()}


@pytest.mark.parametrize("tile_rows", [4096, 40])
def test_made_up_vectors(spark, tile_rows):
    random = np.random.default_rng(6)
    centres = random.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + random.normal(size=16) * 0.08).astype(np.float32).tolist(), i % 3)
            for i in range(300)]
    rows += [(300 + i, rows[5][1], rows[5][2]) for i in range(30)]
    rows += [(400, None, 1), (401, [], 1), (402, [0.0] * 16, 1), (403, [None] + [1.0] * 15, 1),
             (404, [float("nan")] * 16, 1), (405, [float("inf")] * 16, 1), (406, rows[0][1], None),
             (407, rows[0][1][:8], 0), (408, rows[1][1], 1), (409, (np.array(rows[1][1]) * 3).tolist(), 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    rows = [tuple(row) for row in vectors.collect()]
    assert found(embedding_dedup.near_duplicate_vectors(vectors, tile_rows=tile_rows)) == expected(rows)
    assert embedding_dedup.near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_embeddings(spark):
    rows = [tuple(row) for row in spark.read.parquet(sf("sf0.01") + "/embeddings.parquet")
            .select("vec_id", "embedding", "label").collect()]
    assert found(embedding_dedup.embedding_near_duplicates(spark, sf("sf0.01"))) == expected(rows)


def test_quantisation_error_bounds_the_product():
    random = np.random.default_rng(7)
    unit = random.normal(size=(200, 32))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    steps, scale, error = embedding_dedup.quantise(unit)
    about = (steps.astype(float) * scale[:, None]) @ (steps.astype(float) * scale[:, None]).T
    bound = error[:, None] * (1 + error) + error * (1 + error[:, None]) + error[:, None] * error
    assert (np.abs(about - unit @ unit.T) <= bound + 1e-12).all()


def test_cells_hold_every_link_and_far_ones_never_meet():
    random = np.random.default_rng(8)
    centres = random.normal(size=(20, 24))
    unit = np.repeat(centres, 30, axis=0) + random.normal(size=(600, 24)) * 0.15
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    home, visits = embedding_dedup.visited_cells(unit, unit[::30], 0.98)
    i, j = np.nonzero(unit @ unit.T >= 0.98)
    assert len(i) > 2 * len(unit) and visits[i, home[j]].all()
    assert visits[np.arange(600), home].all() and visits.mean() < 0.2


def test_far_apart_tiles_share_no_task(spark):
    random = np.random.default_rng(9)
    rows = [(i, 0, 1, (np.eye(8)[i % 2] + random.normal(size=8) * 0.01).tolist()) for i in range(200)]
    nodes = spark.createDataFrame(rows, "node long, part long, copies long, embedding array<double>")
    placed = embedding_dedup.place_in_cells(nodes, {0: np.eye(8)[:2]}, 0.98)
    tasks = embedding_dedup.deal_tiles(placed, 30).groupBy("part", "cell", "tiles").agg({"node": "collect_set"}).collect()
    assert len(tasks) == 2 * 4 * 4 and all(len({node % 2 for node in task[3]}) == 1 for task in tasks)
