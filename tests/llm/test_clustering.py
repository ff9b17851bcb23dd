"""Clustering against brute force, and zone maps that leave centroids out."""

import hashlib

import numpy as np
import pytest

from tabrisk.llm import clustering
from tabrisk.llm.clustering import assign_clusters, cluster_embeddings, hilbert_keys, move_centroids, possible_centroids, zone_blocks


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (5, 2)])
def test_curve_visits_neighbours(axes, bits):
    cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * axes), axis=-1).reshape(-1, axes)
    keys = hilbert_keys(cells, bits)
    path = cells[np.lexsort(keys.T[::-1])]
    assert len(np.unique(keys, axis=0)) == len(cells)
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def _brute_force(points, centroids, rounds):
    for last in [False] * rounds + [True]:
        gaps = ((points[:, None] - centroids) ** 2).sum(axis=2)
        cluster = gaps.argmin(axis=1)
        if last:
            return centroids, cluster, gaps.min(axis=1)
        centroids = np.array([points[cluster == k].sum(axis=0) // (cluster == k).sum() if (cluster == k).any() else c for k, c in enumerate(centroids)])


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(clustering, "BLOCK", 20)
    rng = np.random.default_rng(0)
    middles = rng.integers(-500, 500, (12, 3))
    points = middles[rng.integers(0, 12, 700)] + rng.integers(-20, 20, (700, 3))
    points[100:400] = points[100]
    rows = [(i, [int(x) for x in p], "") for i, p in enumerate(points)] + [(None, [1, 2, 3], ""), (5, None, ""), (6, [1, None, 2], ""), (7, [1, 2], ""), (8, [], "")]
    # Two equal centroids tie, and the last one never gets a vector.
    centroids = np.vstack([points[[0, 1, 1, 2, 3, 4, 5, 6]], [[90_000, 0, 0]]])
    blocks = zone_blocks(spark.createDataFrame(rows, "vec_id long, vector array<long>, cluster string"), 3).cache()
    points = np.vstack([points, [[1, 2, 3]]])
    expected, cluster, distance = _brute_force(points, centroids, 6)
    found = move_centroids(blocks, centroids, 6)
    assert np.array_equal(found, expected)
    got = {r.vec_id: (r.cluster, r.distance) for r in assign_clusters(blocks, found).collect()}
    assert got == {i if i < 700 else None: (c, d) for i, (c, d) in enumerate(zip(cluster.tolist(), distance.tolist()))}
    tried = [len(possible_centroids(np.array(b.low), np.array(b.high), found)) for b in blocks.collect()]
    assert sum(tried) < 0.5 * len(found) * len(tried)
    assert assign_clusters(zone_blocks(blocks.selectExpr("1L as vec_id", "low as vector").where("false"), 3), found).count() == 0


def test_embedding_clusters(spark, scratch_dir):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 4)).astype(np.float32)
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)] + [(60, None, 1), (61, [float("nan")] * 4, 1), (62, [None] * 4, 1), (63, [1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    table.write.parquet(f"{scratch_dir}/some/embeddings.parquet")
    table.where("false").write.parquet(f"{scratch_dir}/none/embeddings.parquet")
    points = np.floor(vectors.astype(float) * 1024).astype(int)
    first = sorted(range(60), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]
    centroids, cluster, distance = _brute_force(points, points[first], 10)
    got = {r.vec_id: r for r in cluster_embeddings(spark, f"{scratch_dir}/some", width=4).collect()}
    assert sorted(got) == list(range(60))
    for i, r in got.items():
        digest = hashlib.sha256(",".join(str(x) for x in centroids[cluster[i]]).encode()).hexdigest()
        assert tuple(r)[1:] == (cluster[i], distance[i], distance[cluster == cluster[i]].sum(), distance.sum(), digest)
    assert cluster_embeddings(spark, f"{scratch_dir}/none", width=4).count() == 0
