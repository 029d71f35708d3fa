"""Tests for distributed decision trees against a recursive Gini reference implementation."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size
from reelsift.operators.trees import (
    Trees,
    TreeSpec,
    crown,
    gini,
    grow_trees,
    model,
    narrowing,
    subtrees,
    training,
    training_data,
)
from reelsift.operators.trees.columns import EncodedFeatures
from reelsift.operators.trees.growth import TreeBuilder, TreeParams, get_left_child_ids
from tests.helpers import (
    assert_same_rows,
    measure_batch_bytes,
    make_examples,
    measure_peak_bytes,
)

CLASSES = np.array([-4, 3, 2**40])


def purity(labels):
    return (np.unique(labels, return_counts=True)[1] ** 2).sum() / len(labels)


def get_left_child_id(node_id):
    return (
        2 * node_id
        if node_id < 2**61
        else int(get_left_child_ids(np.array([node_id]))[0])
    )


def fit_reference_tree(features, labels, spec, node_id=1, depth=0):
    """Fit by exhaustive search, returning {node ID: (feature, threshold, class counts, gain)}."""
    counts = (labels == CLASSES[:, None]).sum(axis=1).tolist()
    best_split = None
    if (
        depth != spec.max_depth
        and len(labels) >= spec.min_split
        and len(set(labels)) > 1
    ):
        for feature, column in enumerate(features.T):
            values = np.unique(column)
            for threshold in values[:-1] / 2 + values[1:] / 2:
                score = purity(labels[column <= threshold]) + purity(
                    labels[column > threshold]
                )
                if best_split is None or score > best_split[0]:
                    best_split = score, feature, threshold
    if best_split is None:
        return {node_id: (None, None, counts, 0.0)}
    score, feature, threshold = best_split
    left = features[:, feature] <= threshold
    return {
        node_id: (feature, threshold, counts, score - purity(labels)),
        **fit_reference_tree(
            features[left], labels[left], spec, get_left_child_id(node_id), depth + 1
        ),
        **fit_reference_tree(
            features[~left],
            labels[~left],
            spec,
            get_left_child_id(node_id) + 1,
            depth + 1,
        ),
    }


def find_reference_leaf(tree, row):
    node_id = 1
    while (feature := tree[node_id][0]) is not None:
        node_id = get_left_child_id(node_id) + int(row[feature] > tree[node_id][1])
    return node_id


def predict_with_reference_tree(tree, features):
    return np.array(
        [
            CLASSES[np.argmax(tree[find_reference_leaf(tree, row)][2])]
            for row in features
        ]
    )


@pytest.fixture(scope="module")
def data():
    """Data with noisy labels based on f0 and f1. A third of feature rows match; f5 is constant."""
    rng = np.random.default_rng(0)
    numeric = rng.normal(size=(360, 3)).round(1)
    flags = rng.random((360, 2)) < 0.2
    features = np.column_stack([numeric, flags, np.ones(360)])
    features[::3] = features[0]
    true_class = (features[:, 0] > 0).astype(int) + (features[:, 1] > 0.5)
    return (
        features,
        CLASSES[np.where(rng.random(360) < 0.2, rng.integers(0, 3, 360), true_class)],
    )


@pytest.fixture(scope="module")
def examples(spark, data):
    return make_examples(spark, *data)


@pytest.fixture
def small_tasks(monkeypatch):
    """Cap subtrees at 60 rows so the top tree spans several levels and triggers regrouping."""
    monkeypatch.setattr(crown, "REGROUP_AT_GROWTH", 3)
    monkeypatch.setattr(training_data, "MAX_SUBTREE_VALUES", 360)


def assert_matches_reference_tree(nodes, expected):
    assert sorted(node.node_id for node in nodes) == sorted(expected)
    for node in nodes:
        feature, threshold, counts, decrease = expected[node.node_id]
        assert (node.feature, node.threshold, node.class_counts) == (
            feature,
            threshold,
            counts,
        )
        assert node.decrease == pytest.approx(decrease)


@pytest.mark.parametrize("bins", [1024, 8])
def test_trees_match_reference_implementation(
    examples, data, small_tasks, monkeypatch, bins
):
    monkeypatch.setattr(training_data, "MAX_BINS", bins)
    monkeypatch.setattr(narrowing, "RUN_ROWS", 10)
    monkeypatch.setattr(narrowing, "CELLS_PER_RANGE", 3)
    features, labels = data
    specs = [TreeSpec(), TreeSpec(max_depth=4, min_split=30)]
    trees = grow_trees(examples, specs, [lit(True), col("key") < 300])
    for tree_id, row_slice in enumerate([slice(None), slice(300)]):
        expected = fit_reference_tree(
            features[row_slice], labels[row_slice], specs[tree_id]
        )
        assert_matches_reference_tree(
            trees.nodes.where(col("tree") == tree_id).collect(), expected
        )


def test_rare_value_next_to_frequent_value_gets_separate_leaf(spark, monkeypatch):
    monkeypatch.setattr(crown, "MIN_SUBTREE_ROWS", 16_000)
    offsets = 10 * np.arange(12_000)
    values = np.concatenate(
        [1_000 + offsets, [200_000] * 22_000, [199_999] * 6, 300_000 + offsets]
    )
    labels = np.repeat(range(4), [12_000, 22_000, 6, 12_000])
    examples = make_examples(spark, values[:, None], labels)
    leaves = grow_trees(examples, [TreeSpec()]).nodes.where("feature IS NULL").collect()
    assert sorted(max(leaf.class_counts) for leaf in leaves) == [
        6,
        12_000,
        12_000,
        22_000,
    ]


def test_tree_is_identical_when_trained_alone_or_in_batch(spark, monkeypatch):
    monkeypatch.setattr(crown, "MIN_SUBTREE_ROWS", 1_500)
    rng = np.random.default_rng(1)
    values = rng.pareto(1, (4_000, 2))
    examples = make_examples(
        spark, values, (values + rng.normal(size=(4_000, 2)) > 1).sum(1)
    )
    single_df, batch_df = (
        grow_trees(examples, [TreeSpec()] * n).nodes.where("tree = 0") for n in (1, 7)
    )
    assert_same_rows(single_df.drop("subtree"), batch_df.drop("subtree"))


@pytest.mark.parametrize("broadcast_nodes", [10**6, 0])
def test_depth_has_no_limit(spark, monkeypatch, broadcast_nodes):
    monkeypatch.setattr(model, "MAX_BROADCAST_NODES", broadcast_nodes)
    features = np.arange(90.0)[:, None]
    labels = CLASSES[np.arange(90) % 3]
    examples = make_examples(spark, features, labels)
    deep_tree = grow_trees(examples, [TreeSpec()])
    assert deep_tree.nodes.agg(F.max("depth")).first()[0] == 89
    assert_matches_reference_tree(
        deep_tree.nodes.collect(), fit_reference_tree(features, labels, TreeSpec())
    )

    df = examples.rows.withColumn("tree", lit(0))
    specs = [TreeSpec(), TreeSpec(70)]
    assert deep_tree.predict(df).where("prediction = label").count() == 90
    actual = (
        deep_tree.accuracy_when_pruned(df, specs)
        .select("max_depth", "accuracy")
        .collect()
    )
    assert dict(actual) == {None: 1.0, 70: 77 / 90}


@pytest.mark.parametrize("broadcast_nodes", [10**6, 0])
def test_saved_trees_route_rows_to_their_leaves(
    spark, examples, data, small_tasks, monkeypatch, tmp_path, broadcast_nodes
):
    monkeypatch.setattr(model, "MAX_BROADCAST_NODES", broadcast_nodes)
    monkeypatch.setattr(model, "ROWS_PER_GROUP", 40)
    assert Trees.load(spark, str(tmp_path)) is None
    grow_trees(examples, [TreeSpec()]).save(str(tmp_path))
    df = examples.rows.withColumn("tree", lit(0))
    actual = Trees.load(spark, str(tmp_path)).predict(df).orderBy("key").toPandas()
    expected = fit_reference_tree(*data, TreeSpec())
    assert actual.node_id.tolist() == [
        find_reference_leaf(expected, row) for row in data[0]
    ]
    assert (actual.prediction == predict_with_reference_tree(expected, data[0])).all()


def test_subtree_training_avoids_float64_feature_copies(spark):
    rng = np.random.default_rng(2)
    features = np.column_stack(
        [rng.random((30_000, 3)), rng.random((30_000, 37)) < 0.05]
    )
    examples = make_examples(spark, features, rng.integers(0, 3, 30_000))
    params = TreeParams([TreeSpec(max_depth=6)], examples.feature_names)
    tree = np.array([0])
    counts = np.array([[examples.class_sizes[label] for label in examples.classes]])
    root = {
        "tree": tree,
        "node_id": tree + 1,
        "depth": tree,
        "parent_rows": counts.sum(axis=1),
    }
    builder = TreeBuilder(params, counts=counts, **root)
    with training_data.TrainingData(examples) as data:
        subtree_table = subtrees.Subtrees(data, builder, tree).rows.toArrow()
        assert data.blocks.table.toArrow().nbytes < features.nbytes / 3
    assert (
        measure_peak_bytes(lambda: subtrees._grow_subtree(builder, subtree_table))
        < 3.5 * features.nbytes
    )
    assert builder.nodes["depth"].max() == 6


def test_split_search_on_random_labels_prunes_most_rows_and_keeps_best_split():
    labels = np.random.default_rng(3).choice(3, 200_000, p=[0.8, 0.1, 0.1])
    cumulative_counts = np.cumsum(labels[:, None] == np.arange(3), axis=0)
    counts = np.bincount(np.arange(len(labels)) // 200 * 3 + labels, minlength=3_000)
    cell, label = np.divmod(np.arange(len(counts)), 3)
    cells = {"part": 0 * cell, "cell": cell, "label": label, "count": counts}
    cells |= {"low": 200.0 * cell, "high": 200.0 * cell + 199}
    ranges = narrowing.build_initial_ranges(
        np.array([[True]]), [0], cumulative_counts[-1:]
    )
    best, remaining = narrowing.search_cells(cells, ranges, cumulative_counts[-1:])

    child_counts = (
        cumulative_counts[:-1],
        cumulative_counts[-1] - cumulative_counts[:-1],
    )
    threshold = (
        sum((c**2).sum(axis=1) / c.sum(axis=1) for c in child_counts).argmax() + 0.5
    )
    assert (
        best["threshold"][0] == threshold
        or ((remaining["low"] < threshold) & (threshold < remaining["high"])).any()
    )
    assert remaining["rows"].sum() < len(labels) / 4


def test_dropping_feature_reuses_large_nodes_above_its_splits(
    examples, data, small_tasks, monkeypatch
):
    def spy_best_splits(training_rows, builder, node_indices):
        searched_ids.extend(builder.nodes["node_id"][node_indices])
        return original_best_splits(training_rows, builder, node_indices)

    features, labels = data
    root_feature = fit_reference_tree(features, labels, TreeSpec(max_depth=1))[1][0]
    searched_ids = []
    original_best_splits = crown._best_splits
    selected_features = [root_feature, 2, 3, 4, 5]
    with training_data.TrainingData(
        examples
    ) as dataset, training.FeatureEliminationTree(dataset) as tree:
        tree.importances(examples.feature_names)
        monkeypatch.setattr(crown, "_best_splits", spy_best_splits)
        importances = tree.importances([f"f{feature}" for feature in selected_features])
    assert searched_ids and 1 not in searched_ids
    nodes = fit_reference_tree(
        features[:, selected_features], labels, TreeSpec()
    ).values()
    gains = [
        sum(node[3] for node in nodes if node[0] == i)
        for i in range(len(selected_features))
    ]
    assert list(importances.values()) == pytest.approx(gains)


@pytest.mark.parametrize("threshold", [-1.0, 0.0, 7.5, 253.0, 300.0])
def test_encoded_threshold_comparison_matches_raw_values(threshold):
    values = np.append(np.arange(254.0)[::-1], np.nan)
    actual = EncodedFeatures([values]).exceeds(0, threshold, np.arange(len(values)))
    assert actual.tolist() == (values > threshold).tolist()


@pytest.mark.parametrize("width", [3, 64, 130])
def test_nodes_count_only_sampled_features(width):
    rng = np.random.default_rng(4)
    values = rng.integers(0, 4, (width, 500)) * (rng.random((width, 500)) < 0.3)
    features = EncodedFeatures(values)
    row_mask = rng.random(500) < 0.8
    bins = gini.Bins.of(features.values)
    candidates = rng.random((width, 7)) < 0.4
    slots = rng.integers(-1, 7, row_mask.sum())
    entries = bins.entries(features, by_row=True).of_rows(row_mask)
    actual = np.zeros_like(values[:, row_mask])
    for rows, bin_ids in entries.tried(slots, candidates):
        np.add.at(
            actual, (bins.feature[bin_ids], rows), bins.value[bin_ids].astype(int)
        )
    assert (actual == values[:, row_mask] * candidates[:, slots] * (slots >= 0)).all()


def test_router_skips_blocks_without_rows_in_large_nodes():
    one = np.array([1])
    params = TreeParams([TreeSpec()], ["f0"])
    root = {"tree": one - 1, "node_id": one, "depth": one - 1, "parent_rows": 8 * one}
    builder = TreeBuilder(params, counts=np.array([[4, 4]]), **root)
    split = {
        "slot": [0],
        "feature": 0,
        "threshold": 5.0,
        "left_counts": np.array([[2, 1]]),
    }
    builder.split(one - 1, split)
    block = {"features": EncodedFeatures([np.arange(3.0)]), "row": np.arange(3)}
    left, right = (
        list(crown.TopTreeRouter(builder, node * one).route(block)) for node in (1, 2)
    )
    assert [slots.tolist() for slots, _ in left] == [[0, 0, 0]] and not right


def test_routing_selects_only_features_used_in_splits(spark):
    features = np.zeros((12, 20))
    features[:, 7], features[:, 18] = np.arange(12) % 2, np.arange(12) >= 6
    examples = make_examples(spark, features, CLASSES[features.sum(axis=1).astype(int)])
    router, _ = grow_trees(examples, [TreeSpec()])._routes()
    feature_count = size(router.on_tested_features()[1])
    df = examples.rows.withColumn("tree", lit(0))
    actual = df.orderBy("key").select(feature_count, router.column()).collect()
    expected = fit_reference_tree(
        features, CLASSES[features.sum(axis=1).astype(int)], TreeSpec()
    )
    assert actual == [(3, find_reference_leaf(expected, row)) for row in features]


def test_large_partition_is_scanned_in_small_batches(spark, examples, monkeypatch):
    monkeypatch.setattr(training_data, "spread", lambda df: df)
    features_expr = (
        "transform(sequence(1, 60), n -> double(if(n = 1, id, id % n))) features"
    )
    df = spark.range(280_000, numPartitions=1).selectExpr(
        "id key", "3L label", features_expr
    )
    wide_examples = replace(examples, rows=df, feature_names=tuple(map(str, range(60))))
    with training_data.TrainingData(wide_examples) as data:
        batch_sizes = measure_batch_bytes(data.blocks.table)
    assert max(batch_sizes) < sum(batch_sizes) / 3


@pytest.mark.parametrize("broadcast_nodes", [10**6, 0])
def test_predict_matches_reference_without_joins(
    examples, data, small_tasks, monkeypatch, capsys, broadcast_nodes
):
    monkeypatch.setattr(model, "MAX_BROADCAST_NODES", broadcast_nodes)
    spec = TreeSpec(max_depth=3)
    predictions_df = grow_trees(examples, [spec]).predict(
        examples.rows.withColumn("tree", lit(0))
    )
    predictions_df.explain()
    assert "Join" not in capsys.readouterr().out
    actual = predictions_df.orderBy("key").toPandas()
    tree = fit_reference_tree(*data, spec)
    counts = np.array([tree[find_reference_leaf(tree, row)][2] for row in data[0]])
    assert (actual.prediction == predict_with_reference_tree(tree, data[0])).all()
    assert (actual.probability == counts.max(axis=1) / counts.sum(axis=1)).all()


def test_scoring_does_not_materialize_per_row_decision_paths(spark):
    features = np.arange(40.0)[:, None]
    labels = CLASSES[np.arange(40) % 3]
    examples = make_examples(spark, features, labels)
    deep_tree = grow_trees(examples, [TreeSpec()])
    router, _ = deep_tree._routes()
    table = pa.concat_tables(
        [examples.rows.withColumn("tree", lit(0)).toArrow()] * 1_000
    )
    assert measure_peak_bytes(lambda: router.visits(table)) < 150 * len(table)
    hits = router.visits(table).to_pandas().groupby("node_id").hits.sum().to_dict()
    assert hits == {
        node.node_id: 1_000 * node.rows for node in deep_tree.nodes.collect()
    }
