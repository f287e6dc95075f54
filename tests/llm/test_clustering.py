"""Test bisector-based k-means against brute-force distance search in arbitrary-precision integers and in SQL."""

import math
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.awkward import sample_dir
from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpus import with_conflicting_columns
from tickloom.llm import clustering, jobs, jobs_sql

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
SQL_BY_JOB = {jobs.embedding_clusters: jobs_sql.EMBEDDING_CLUSTERS}
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.5] * 63,
    [0.5] * 65,
    *([0.5] * 63 + [invalid] for invalid in (None, math.nan, math.inf, -math.inf)),
]


def nearest(point, centroids):
    distances = [
        sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def reference_clusters(rows, dimensions=64, k=40):
    def null_on_overflow(value):
        return value if value < 2**63 else None

    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or []) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    hash_ordered_rows = sorted(
        valid_rows,
        key=lambda row: (
            row[0] is None,
            sha256(f"2:{row[0]}".encode()).hexdigest(),
            row[1],
        ),
    )
    centroids = [point for _, point in hash_ordered_rows[:k]]
    for _ in range(5):
        labels = [nearest(point, centroids)[0] for _, point in valid_rows]
        for label in set(labels):
            members = [
                point
                for (_, point), cluster in zip(valid_rows, labels)
                if cluster == label
            ]
            centroids[label] = [sum(axis) // len(members) for axis in zip(*members)]
    assignments = [(vec_id, *nearest(point, centroids)) for vec_id, point in valid_rows]
    for vec_id, cluster, distance in assignments:
        cluster_inertia = sum(row[2] for row in assignments if row[1] == cluster)
        total_inertia = sum(row[2] for row in assignments)
        digest = sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest()
        yield vec_id, cluster, null_on_overflow(distance), null_on_overflow(
            cluster_inertia
        ), null_on_overflow(total_inertia), digest


def write_vectors(spark, data_dir, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    spark.createDataFrame(table).repartition(3).write.parquet(
        f"{data_dir}/embeddings.parquet"
    )
    return to_tuples(table)


def make_edge_case_vectors():
    rng = np.random.default_rng(3)
    vectors = [
        *rng.normal(0, 0.2, (90, 64)).tolist(),
        *[[-0.001] * 64] * 60,
        *INVALID_EMBEDDINGS,
    ]
    return [
        *enumerate(vectors, -5),
        (7, vectors[0]),
        (8, vectors[13]),
        (None, vectors[1]),
        (None, None),
    ]


@settings(deadline=None, max_examples=200)
@given(st.sampled_from([1, 2**29, 2**31, 10**30]), st.data())
def test_bisector_search_returns_first_nearest_centroid(scale, data):
    vectors = st.lists(
        st.lists(st.integers(-2, 2).map(lambda n: n * scale), min_size=3, max_size=3),
        min_size=1,
    )
    centroids = data.draw(vectors)
    points = data.draw(vectors)
    point_array = np.array(points, np.int64 if scale < 2**62 else object)
    actual = clustering.CentroidBisectors(centroids).nearest(point_array)
    assert list(zip(*actual)) == [nearest(point, centroids) for point in points]


def test_job_matches_reference_k_means_on_edge_cases(spark, tmp_path):
    expected = list(
        reference_clusters(write_vectors(spark, tmp_path, make_edge_case_vectors()))
    )
    assert (
        len({row[1] for row in expected}) < 40
    ), "the copies should leave centroids empty"
    assert_rows_equal(jobs.embedding_clusters(spark, str(tmp_path)).toArrow(), expected)


@pytest.mark.parametrize("k", [2, 3, 40])
def test_large_components_do_not_overflow(spark, tmp_path, k):
    vectors = [
        [3e38, -3e38],
        [2.9e38, -3e38],
        [1e7, 0.5],
        [-1e7, 1e-30],
        [0.25, -1e-30],
        [0.5, 0.75],
    ]
    rows = write_vectors(spark, tmp_path, enumerate(vectors))
    assert_rows_equal(
        jobs.embedding_clusters(spark, str(tmp_path), dimensions=2, k=k).toArrow(),
        reference_clusters(rows, 2, k),
    )


@pytest.mark.parametrize("data", ["odd", "sample"])
def test_job_matches_sql_reference(spark, tmp_path, data):
    write_vectors(spark, tmp_path, make_edge_case_vectors())
    data_dir = sample_dir() if data == "sample" else str(tmp_path)
    with duckdb.connect() as connection:
        connection.register(
            "embeddings", pq.read_table(f"{data_dir}/embeddings.parquet")
        )
        expected = connection.sql(SQL_BY_JOB[jobs.embedding_clusters]).to_arrow_table()
    actual = jobs.embedding_clusters(spark, data_dir).toArrow()
    assert actual.schema.equals(expected.schema)
    assert_rows_equal(actual, to_tuples(expected))


@pytest.mark.parametrize("vectors", [[], INVALID_EMBEDDINGS])
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, vectors):
    write_vectors(spark, tmp_path, enumerate(vectors))
    assert jobs.embedding_clusters(spark, str(tmp_path)).collect() == []


def test_overwrites_conflicting_columns_and_preserves_others(spark):
    rows = [(1, [0.0, 0.0]), (2, [0.0, 1.0]), (3, [9.0, 9.0])]
    vectors = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
        "cluster",
        "cell",
    )
    clusters = clustering.fit(
        vectors, clustering.Quantizer(2, scale=2), k=2, rounds=3, seed=0
    )
    assert sorted(zip(clusters.centroids, clusters.sizes, clusters.inertias)) == [
        ([0, 1], 2, 2),
        ([18, 18], 1, 0),
    ]
    assignments = clustering.assign(vectors, clusters).orderBy("vec_id").collect()
    assert [(row.distance, row.cell, row["a.`b"]) for row in assignments] == [
        (n, "mine", "mine") for n in (1, 1, 0)
    ]


@pytest.mark.parametrize("k", [0, 5000])
def test_rejects_out_of_range_k(spark, k):
    with pytest.raises(ValueError, match="k must be"):
        clustering.fit(spark.range(1), clustering.Quantizer(64), k, rounds=1, seed=0)
