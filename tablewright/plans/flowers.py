"""Flower species classification and feature selection using four measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewright.frames import create_small_df
from tablewright.functions.columns import all_finite
from tablewright.operators.sampling import split_train_test
from tablewright.operators.scale import Scaler
from tablewright.operators.tree import DecisionTree, DepthSelection, accuracy
from tablewright.plans.job import JobResult, figure
from tablewright.schema import ROW_ID
from tablewright.sources.datasets import FLOWER_MEASURE_COLUMNS, FLOWERS
from tablewright.sources.readers import read_source, read_table, table_path
from tablewright.sources.warehouse import Warehouse

TREE_DEPTH = 3
TREE_TABLE = "species_tree"
SCALER_TABLE = "flower_scaler"


def _fit_tree(flowers: DataFrame, max_depth: int = TREE_DEPTH) -> DecisionTree:
    return DecisionTree.fit(
        flowers, FLOWER_MEASURE_COLUMNS, "species", max_depth=max_depth
    )


def run_flower_tree(
    spark: SparkSession,
    path: str,
    *,
    test_share: float = 0.3,
    max_depth: int = TREE_DEPTH,
    seed: int = 0,
) -> JobResult:
    """Split the labelled flowers, fit an entropy-based decision tree on the training set and evaluate on the test set.

    The tree is trained on unscaled features. Side outputs are its ``nodes`` and both subsets
    ``standardized`` with the training set's statistics.
    """
    flowers, bad_lines = read_source(spark, path, FLOWERS)
    valid = flowers.where(
        all_finite(FLOWER_MEASURE_COLUMNS) & col("species").isNotNull()
    )
    subsets = split_train_test(valid, key=ROW_ID, test_share=test_share, seed=seed)
    training = subsets.where("subset = 'train'")
    tree = _fit_tree(training, max_depth)
    predictions = tree.classify(subsets)
    test_accuracy = accuracy(predictions.where("subset = 'test'"), "species")
    return JobResult(
        predictions.select(
            ROW_ID,
            "subset",
            "species",
            "predicted",
            lit(test_accuracy).cast("double").alias("accuracy"),
        ),
        {
            "standardized": lambda: Scaler.fit(training, FLOWER_MEASURE_COLUMNS).apply(
                subsets
            ),
            "nodes": lambda: tree.to_frame(spark),
        },
        lambda: [f"accuracy: {figure(test_accuracy, 2)}"],
        bad_lines,
    )


def run_attribute_selection(
    spark: SparkSession, path: str, *, max_depth: int = TREE_DEPTH
) -> JobResult:
    """Compute feature importances from information gain; ``reduced`` keeps only the features the tree uses."""
    flowers, bad_lines = read_source(spark, path, FLOWERS)
    importances = [
        (feature, score, score > 0)
        for feature, score in _fit_tree(flowers, max_depth).importances().items()
    ]
    selected = [feature for feature, _, is_selected in importances if is_selected]
    return JobResult(
        create_small_df(
            spark, importances, "feature string, importance double, selected boolean"
        ),
        {"reduced": lambda: flowers.select(ROW_ID, *selected, "species")},
        lambda: [f"selected: {', '.join(selected) or 'nothing'}"],
        bad_lines,
    )


def run_flower_depth_selection(
    spark: SparkSession,
    path: str,
    warehouse: Warehouse,
    *,
    max_depth: int = 12,
    n_folds: int = 5,
) -> JobResult:
    """Select the tree depth by cross-validation, and store a tree of that depth trained on all rows.

    The result holds scores per depth and fold. ``classify_flowers`` then uses the stored tree. With fewer
    labelled flowers than folds, no depth is selected and no tree is stored.
    """
    flowers, bad_lines = read_source(spark, path, FLOWERS)
    selection = DepthSelection.fit(
        flowers,
        FLOWER_MEASURE_COLUMNS,
        "species",
        key=ROW_ID,
        max_depth=max_depth,
        n_folds=n_folds,
    )
    if selection.chosen_depth:
        warehouse.replace(TREE_TABLE, selection.tree.to_frame(spark))
    report_lines = [
        f"depth {depth}: accuracy {figure(score, 2)}"
        for depth, score in selection.accuracies().items()
    ]
    report_lines.append(f"chosen depth: {selection.chosen_depth or 'none'}")
    return JobResult(
        selection.to_frame(spark), report=lambda: report_lines, bad_lines=bad_lines
    )


def fit_and_store_tree(flowers: DataFrame, warehouse: Warehouse) -> None:
    """Fit the tree on all labelled flowers and store it with its feature and class names."""
    warehouse.replace(TREE_TABLE, _fit_tree(flowers).to_frame(warehouse.spark))


def classify_flowers(flowers: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Classify flowers with the stored tree, without retraining."""
    return DecisionTree.from_frame(warehouse.read(TREE_TABLE)).classify(flowers)


def flower_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled flower's subset and predicted species, with the test set accuracy."""
    return run_flower_tree(spark, table_path(data_dir, FLOWERS)).table


def flower_depth_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leaf and correct prediction counts for twelve depths across five folds, with the selected depth."""
    return run_flower_depth_selection(
        spark, table_path(data_dir, FLOWERS), Warehouse.scratch(spark)
    ).table


def tree_attribute_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of a tree trained on all labelled flowers."""
    return run_attribute_selection(spark, table_path(data_dir, FLOWERS)).table


def tree_node_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the splits, class counts and entropies of a tree trained on all labelled flowers."""
    return _fit_tree(read_table(spark, data_dir, FLOWERS)).profile(spark)


def tree_score_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the tree, then return the predicted species and leaf confidence for each unlabelled flower."""
    flowers = read_table(spark, data_dir, FLOWERS)
    warehouse = Warehouse.scratch(spark)
    fit_and_store_tree(flowers, warehouse)
    return classify_flowers(flowers.where("species IS NULL"), warehouse).select(
        ROW_ID, "predicted", "confidence"
    )


def scale_fit_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaler on the labelled flowers only, store it and use it to convert all flowers to z-scores."""
    is_train = col("species").isNotNull().alias("is_train")
    flowers = read_table(spark, data_dir, FLOWERS).select(
        ROW_ID, is_train, *FLOWER_MEASURE_COLUMNS
    )
    scaler = Scaler.fit(flowers.where("is_train"), FLOWER_MEASURE_COLUMNS)
    return Scaler.from_frame(
        Warehouse.scratch(spark).replace(SCALER_TABLE, scaler.to_frame(spark))
    ).apply(flowers)
