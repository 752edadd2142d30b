"""Test decision trees and k-means against brute-force references for model quality and exact statistics."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tablewright.frames import create_small_df
from tablewright.operators.kmeans import Clustering
from tablewright.operators.kmeans.bounds import BoundedRows
from tablewright.operators.tree import DecisionTree, accuracy
from tablewright.operators.tree.model import Node
from tablewright.plans import brokers, flowers
from tablewright.plans.footfall import outliers, reduction
from tablewright.sources.datasets import (
    FLOWER_MEASURE_COLUMNS,
    FLOWERS,
    FOOTFALL,
    FOOTFALL_COUNT_COLUMNS,
    RATIO_COLUMNS,
)
from tablewright.sources.readers import table_path
from tests import brute_force
from tests.support import assert_rows, read_complete_rows, records, rows_of


def measures(pdf):
    return pdf[list(FLOWER_MEASURE_COLUMNS)].to_numpy()


def to_pandas_by_row_id(df):
    return df.toPandas().set_index("row_id").sort_index()


def assert_good_clusters(points, cluster_ids):
    """Check the cluster count and quality, and return each point's distance to its centroid."""
    n_clusters = min(10, len(np.unique(points, axis=0)))
    assert sorted(set(cluster_ids)) == list(range(n_clusters))
    distances = brute_force.squared_distances(
        points, [points[cluster_ids == i].mean(axis=0) for i in range(n_clusters)]
    )
    squared_errors = distances[np.arange(len(points)), cluster_ids]
    assert (squared_errors <= distances.min(axis=1)).mean() >= 0.999
    assert (
        squared_errors.sum() <= 1.15 * brute_force.best_kmeans_cost(points, 10) + 1e-9
    )
    return np.sqrt(squared_errors)


def test_holdout_accuracy_is_comparable_to_exhaustive_tree(spark, data_dir):
    labelled = read_complete_rows(data_dir, "flowers", FLOWER_MEASURE_COLUMNS).dropna(
        subset="species"
    )
    result = to_pandas_by_row_id(flowers.flower_tree_job(spark, data_dir))
    assert result["species"].to_dict() == labelled["species"].to_dict()
    if labelled.empty:
        return
    train = labelled[result["subset"] == "train"]
    test = labelled[result["subset"] == "test"]
    assert len(test) == -(-3 * len(labelled) // 10)
    holdout_accuracy = (result["predicted"][test.index] == test["species"]).mean()
    assert result["accuracy"].to_numpy() == pytest.approx(holdout_accuracy)
    reference_tree = brute_force.ExhaustiveTree(
        measures(train), train["species"].to_numpy()
    )
    assert (
        holdout_accuracy
        >= (
            test["species"]
            == [reference_tree.predict(point) for point in measures(test)]
        ).mean()
        - 0.02
    )


def test_node_profile_importances_and_predictions_match_reference(spark, data_dir):
    rows = read_complete_rows(data_dir, "flowers", FLOWER_MEASURE_COLUMNS)
    labelled = rows[rows["species"].notna()]
    unlabelled = rows[rows["species"].isna()]
    classes, rows_by_node, scores = sorted(set(labelled["species"])), {1: rows}, []
    for node_id, feature, threshold, *node_stats in sorted(
        rows_of(flowers.tree_node_profile(spark, data_dir))
    ):
        node_rows = rows_by_node.pop(node_id)
        counts = Counter(node_rows["species"].dropna())
        n_rows, class_counts, entropy, majority = node_stats
        assert (n_rows, class_counts) == (
            counts.total(),
            [counts[name] for name in classes],
        ) and n_rows > 0
        assert entropy == pytest.approx(brute_force.entropy(class_counts) / math.log(2))
        assert counts[majority] == max(class_counts)
        if feature:
            is_left = node_rows[feature] <= threshold
            rows_by_node |= {
                2 * node_id: node_rows[is_left],
                2 * node_id + 1: node_rows[~is_left],
            }
        else:
            scores += [
                (row_id, majority, counts[majority] / n_rows)
                for row_id in node_rows.index[node_rows["species"].isna()]
            ]
    assert_rows(flowers.tree_score_unlabelled(spark, data_dir), scores)

    gains = np.zeros(4)
    if not labelled.empty:
        reference_tree = brute_force.ExhaustiveTree(
            measures(labelled), labelled["species"].to_numpy()
        )
        predicted = dict(
            zip(unlabelled.index, map(reference_tree.predict, measures(unlabelled)))
        )
        assert not rows_by_node
        assert sum(
            predicted[row_id] == species for row_id, species, _ in scores
        ) >= 0.97 * len(scores)
        gains = reference_tree.gains / (reference_tree.gains.sum() or 1)
    importances_df = flowers.tree_attribute_selection(spark, data_dir)
    assert_rows(
        importances_df,
        zip(FLOWER_MEASURE_COLUMNS, gains.tolist(), (gains > 0).tolist()),
        tolerance=0.02,
    )


def test_tree_learns_synthetic_rule_and_round_trips_through_storage(spark, warehouse):
    label_expr = (
        "CASE WHEN id % 50 <= 15 THEN 1 WHEN id % 11 < 5 THEN 2 ELSE 3 END AS `종`"
    )
    feature_exprs = [
        "id % 50 AS `길이.1`",
        "1e12 + id % 11 AS width",
        "id % 7 AS noise",
    ]
    df = spark.range(40_000).selectExpr("id", *feature_exprs, label_expr)
    tree = DecisionTree.fit(df, ["길이.1", "width", "noise"], "종")
    assert {node.threshold for node in tree.nodes.values()} == {15.5, 1e12 + 4.5, None}
    assert tree == DecisionTree.fit(df.repartition(3), tree.features, "종")
    loaded_tree = DecisionTree.from_frame(
        warehouse.replace("tree", tree.to_frame(spark))
    )
    assert accuracy(loaded_tree.classify(df), "종") == 1


def test_tree_learns_rule_despite_many_singleton_classes(spark):
    label_expr = (
        "IF(id < 1300, concat('stray ', id), IF(id % 40 < 25, 'low', 'high')) AS label"
    )
    df = spark.range(50_000).selectExpr("id % 40 AS x", "id % 7 AS noise", label_expr)
    tree = DecisionTree.fit(df, ["noise", "x"], "label")
    assert (len(tree.classes), tree.nodes[1].feature, tree.nodes[1].threshold) == (
        1302,
        "x",
        24.5,
    )
    assert accuracy(tree.classify(df), "label") == 48_700 / 50_000


def tree_to_node_tuples(tree):
    feature_indices = {name: i for i, name in enumerate(tree.features)}
    return {
        node_id: (n.class_counts, feature_indices.get(n.feature), n.threshold)
        for node_id, n in tree.nodes.items()
    }


def make_labelled_df(spark, points, labels):
    ddl = ", ".join(f"x{i} double" for i in range(points.shape[1]))
    return create_small_df(
        spark,
        [(*point, label) for point, label in zip(points, labels)],
        f"{ddl}, label string",
    )


@pytest.mark.parametrize(("max_depth", "max_bins"), [(12, 1024), (2, 8)])
def test_high_cardinality_splits_match_exhaustive_search(spark, max_depth, max_bins):
    rng = np.random.default_rng(3)
    points = np.column_stack(
        [rng.lognormal(0, 2, 6000), rng.normal(size=6000), rng.integers(0, 5, 6000)]
    )
    class_ids = (points[:, 0] > 1).astype(int) + (points[:, 1] > points[:, 2] - 2)
    labels = np.array(list("abc"))[(class_ids + rng.poisson(0.2, 6000)) % 3]
    df = make_labelled_df(spark, points, labels)
    tree = DecisionTree.fit(
        df, ["x0", "x1", "x2"], "label", max_depth=max_depth, max_bins=max_bins
    )
    assert tree_to_node_tuples(tree) == brute_force.build_tree_nodes(
        points, labels, max_depth
    )
    n_correct = sum(max(leaf.class_counts) for leaf in tree.leaves().values())
    assert accuracy(tree.classify(df), "label") == pytest.approx(n_correct / 6000)


def test_tree_allows_zero_gain_splits_and_picks_first_on_ties(spark, either_join):
    points = np.array([(a, b, b) for a in range(6) for b in range(6)], float)
    labels = np.array(["odd" if (a < 3) != (b < 3) else "even" for a, b, _ in points])
    tree = DecisionTree.fit(
        make_labelled_df(spark, points, labels),
        ["x0", "x1", "x2"],
        "label",
        max_depth=2,
        max_bins=3,
    )
    assert tree_to_node_tuples(tree) == brute_force.build_tree_nodes(points, labels, 2)
    assert (tree.nodes[1].threshold, tree.importances()) == (
        0.5,
        {"x0": 0.0, "x1": 1.0, "x2": 0.0},
    )


def test_tree_with_node_ids_over_64_bits_round_trips_and_classifies(spark, warehouse):
    points = np.arange(70.0)[:, None]
    labels = np.array(["even", "odd"] * 35)
    node_tuples = brute_force.build_tree_nodes(points, labels, 100)
    nodes = {
        k: Node(counts, threshold and "x0", threshold)
        for k, (counts, _, threshold) in node_tuples.items()
    }
    tree = DecisionTree(("x0",), ("even", "odd"), nodes)
    assert (
        max(nodes) > 2**64
        and DecisionTree.from_frame(warehouse.replace("tree", tree.to_frame(spark)))
        == tree
    )
    assert (
        accuracy(
            tree.classify(make_labelled_df(spark, points, labels).repartition(1)),
            "label",
        )
        == 1
    )


def test_cross_validation_matches_reference_and_saves_best_tree(
    spark, data_dir, warehouse
):
    rows = read_complete_rows(data_dir, "flowers", FLOWER_MEASURE_COLUMNS).dropna(
        subset="species"
    )
    scores = brute_force.cross_validate_tree(
        measures(rows), rows["species"].to_numpy(), 12, 5
    )
    correct_by_depth = {
        depth: sum(score[-1] for score in scores if score[0] == depth)
        for depth, *_ in scores
    }
    best_depth = max(correct_by_depth, key=correct_by_depth.get, default=None)
    result = flowers.run_flower_depth_selection(
        spark, table_path(data_dir, FLOWERS), warehouse
    )
    assert_rows(result.table, [(*score, score[0] == best_depth) for score in scores])
    assert result.report()[:-1] == [
        f"depth {depth}: accuracy {n / len(rows):.2f}"
        for depth, n in correct_by_depth.items()
    ]
    if scores:
        best_tree = DecisionTree.from_frame(warehouse.read(flowers.TREE_TABLE))
        assert tree_to_node_tuples(best_tree) == brute_force.build_tree_nodes(
            measures(rows), rows["species"].to_numpy(), best_depth
        )
        assert (best_tree.features, list(best_tree.classes)) == (
            FLOWER_MEASURE_COLUMNS,
            sorted(set(rows["species"])),
        )


@pytest.mark.parametrize("n_axes", [3, 70], ids=["plain", "lambda"])
def test_distance_bounds_give_exact_assignments_and_prune_most_rows(spark, n_axes):
    rng = np.random.default_rng(4)
    feature_cols = [f"x{i}" for i in range(n_axes)]
    points = rng.lognormal(0, 1, (3000, 3)) @ rng.random((3, n_axes))
    rows = BoundedRows(
        make_labelled_df(spark, points, [""] * 3000), feature_cols, points[:6]
    )
    prev_assignment = rows.stored
    prev_nearest = brute_force.squared_distances(points, points[:6]).argmin(axis=1)
    for drift, max_recomputed in ((0.01, 600), (0.02, 1200), (5, 3000)):
        centroids = points[:6] + rng.normal(0, drift, (6, n_axes))
        assignment, nearest = rows.assign(
            centroids, prev_assignment
        ), brute_force.squared_distances(points, centroids).argmin(axis=1)
        assert assignment.sizes.tolist() == np.bincount(nearest, minlength=6).tolist()
        assert assignment.sums == pytest.approx(
            np.array([points[nearest == i].sum(axis=0) for i in range(6)]), abs=1e-6
        )
        assert (
            0
            < assignment.n_moved
            == (nearest != prev_nearest).sum()
            <= assignment.n_measured
            <= max_recomputed
        )
        prev_assignment = assignment
        prev_nearest = nearest


def test_equidistant_rows_are_assigned_to_first_centroid(spark):
    points = np.indices((21, 21), float).reshape(2, -1).T
    rng = np.random.default_rng(1)
    corners = np.array([[5, 5], [5, 15], [15, 5], [15, 15]], float)
    rows = BoundedRows(
        make_labelled_df(spark, points, [""] * len(points)), ["x0", "x1"], corners
    )
    for centroids in (
        corners,
        corners + [[0, 0], [0, 0], [0, 0], [-1, -1]],
        corners + rng.integers(-2, 3, (4, 2)),
    ):
        nearest = brute_force.squared_distances(points, centroids).argmin(axis=1)
        assert rows.assign(centroids).sums.tolist() == [
            points[nearest == i].sum(axis=0).tolist() for i in range(4)
        ]


def test_centroid_drift_skips_distance_computation_at_unaffected_boundary(spark):
    points = np.arange(3000.0)[:, None] + 0.5
    rows = BoundedRows(
        make_labelled_df(spark, points, [""] * 3000),
        ["x0"],
        np.array([[500.0], [1500.0], [2500.0]]),
    )
    assignment = rows.assign(np.array([[500.0], [1500.0], [2400.0]]))
    assert (assignment.sizes.tolist(), assignment.n_measured) == (
        [1000, 950, 1050],
        100,
    )


def test_flags_outliers_by_distance_to_converged_centroid(spark, data_dir, warehouse):
    job = outliers.run_footfall_outlier_cleaning(
        spark, table_path(data_dir, FOOTFALL), warehouse
    )
    rows = read_complete_rows(data_dir, "footfall", FOOTFALL_COUNT_COLUMNS)
    result = to_pandas_by_row_id(job.table)
    source = {
        row["row_id"]: tuple(row.values()) for row in records(data_dir, "footfall")
    }
    assert list(result.index) == sorted(source) and result.drop(rows.index).isna().all(
        axis=None
    )
    result, outlier_ids = result.loc[rows.index], set()
    if not rows.empty:
        cluster_ids = result["cluster_no"].to_numpy(int)
        distances = assert_good_clusters(
            rows[list(FOOTFALL_COUNT_COLUMNS)].to_numpy(float), cluster_ids
        )
        assert result["centre_distance"].to_numpy() == pytest.approx(
            distances, rel=1e-9, abs=1e-9
        )
        is_outlier = (
            distances
            - 3
            * np.sqrt(
                np.bincount(cluster_ids, distances**2) / np.bincount(cluster_ids)
            )[cluster_ids]
            > 1e-9
        )
        assert list(result["is_outlier"]) == list(is_outlier)
        outlier_ids = set(rows.index[is_outlier])
    assert_rows(
        warehouse.read(outliers.CLEANED_TABLE),
        [row for row_id, row in source.items() if row_id not in outlier_ids],
    )
    assert_rows(
        warehouse.read(outliers.OUTLIERS_TABLE).drop("cluster_no", "centre_distance"),
        map(source.get, outlier_ids),
    )


def test_kmeans_handles_fewer_distinct_floats_than_clusters(spark):
    df = spark.range(3000).selectExpr("id", "0.1D + id % 3 / 7 AS x")
    assert sorted(Clustering.fit(df, ["x"], 5, key="id").sizes) == [1000] * 3


def test_footfall_cluster_assignments_and_centroids(spark, data_dir):
    rows = read_complete_rows(data_dir, "footfall", FOOTFALL_COUNT_COLUMNS)[
        list(FOOTFALL_COUNT_COLUMNS)
    ].astype(float)
    result = to_pandas_by_row_id(reduction.kmeans_cluster(spark, data_dir))
    assert list(result.index) == list(rows.index)
    clusters = rows.groupby(result["cluster_no"])
    assert list(result["cluster_rows"]) == list(clusters.size()[result["cluster_no"]])
    centroids = [
        (cluster_id, len(members), *members.mean()) for cluster_id, members in clusters
    ]
    assert_rows(reduction.kmeans_centres(spark, data_dir), centroids)
    if not rows.empty:
        assert_good_clusters(rows.to_numpy(), result["cluster_no"].to_numpy())


def test_kmeans_on_principal_components(spark, data_dir):
    statements = read_complete_rows(data_dir, "broker_ratios", RATIO_COLUMNS)
    _, weights, scores = brute_force.principal_components(
        statements[list(RATIO_COLUMNS)].to_numpy()
    )
    result = to_pandas_by_row_id(brokers.kmeans_on_components(spark, data_dir))
    assert list(result.index) == (list(statements.index) if len(weights) else [])
    if len(weights):
        assert set(result["n_components"]) == {len(weights)}
        distances = assert_good_clusters(scores, result["cluster_no"].to_numpy())
        assert result["centre_distance"].to_numpy() == pytest.approx(
            distances, abs=1e-8
        )


def test_rare_points_form_singleton_clusters(spark):
    df = spark.range(200_000).selectExpr(
        "id", "IF(id < 6, id, 1e6 * (id % 2) - 5e5) AS `값.1`"
    )
    clustering = Clustering.fit(df, ["값.1"], 10, key="id")
    assert sorted(clustering.sizes) == [1] * 6 + [99_997] * 2


def test_kmeans_is_independent_of_partitioning(spark):
    points = np.random.default_rng(2).integers(0, 500, (6000, 2)).tolist()
    df = create_small_df(
        spark,
        [(key, *point) for key, point in enumerate(points)],
        "id long, x long, y long",
    )
    original, repartitioned = (
        Clustering.fit(input_df, ["x", "y"], 4, key="id")
        for input_df in (df, df.repartition(5))
    )
    assert np.array_equal(original.centres, repartitioned.centres)


def test_assignment_uses_centroids_from_full_dataset(spark):
    df = spark.range(60_000).selectExpr("id", "1e6 * (id % 3) + id DIV 3 AS x")
    clustering = Clustering.fit(df, ["x"], 3, key="id")
    assert sorted(clustering.anchors[:, 0]) == pytest.approx(
        [9999.5, 1_009_999.5, 2_009_999.5], abs=1e-6
    )
    assert clustering.moving_share == 0


def test_kmeans_warns_when_max_passes_is_reached(spark):
    df = spark.range(30_000).selectExpr(
        "id", *(f"hash(id, '{axis}') AS {axis}" for axis in "xyz")
    )
    with pytest.warns(RuntimeWarning, match="stopped after 3 passes"):
        clustering = Clustering.fit(
            df, list("xyz"), 6, key="id", restarts=1, tolerance=0, max_passes=3
        )
    assert clustering.moving_share > 0
