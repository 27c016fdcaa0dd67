import tracemalloc
from dataclasses import replace
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, least, lit, pmod, xxhash64

from callcast.domain.features import CALL_TIME_PREDICTORS, LABEL
from callcast.domain.rules_sql import LATEST_MESSAGES, with_predictors
from callcast.models import trees
from callcast.models.forest import Forest, ForestSettings
from callcast.models.forest_cells import (
    CellBlock,
    Cells,
    read_blocks,
    iter_bootstrap_samples,
    with_bootstrap_draws,
)
from callcast.models.forest_selection import out_of_bag_errors
from callcast.models.forest_training import fit_forest, grow_forests
from callcast.models.trees import Frontier, JointBins, Sample, Tree
from callcast.operators.encoding import Predictor
from callcast.plans import forest as jobs
from callcast.plans.inputs import modelling_calls
from callcast.runtime import create_small_dataframe
from tests.plain_models import (
    DURATIONS,
    PREDICTOR_COLUMNS,
    load_usable_calls,
    count_forest_votes,
)
from tests.support import brute_force_auc, collect_sorted_rows, run_sql, write_tables

SMALL_FOREST_SETTINGS = ForestSettings(trees=12, max_depth=4)


def assert_same_trees(expected, actual):
    for expected_tree, actual_tree in zip(expected.trees, actual.trees, strict=True):
        assert all(map(np.array_equal, expected_tree, actual_tree))


def compute_weighted_gini(labels):
    return 2 * labels.sum() * (1 - labels.mean()) if len(labels) else 0


@settings(database=None, deadline=None)
@given(
    strategies.lists(
        strategies.tuples(*[strategies.integers(0, n) for n in (4, 4, 1)]),
        min_size=1,
        max_size=40,
    )
)
def test_split_minimises_gini_over_all_thresholds_and_category_subsets(rows):
    numeric, categorical, label = np.array(rows).T
    sample = Sample(
        np.array([numeric, categorical]),
        np.arange(len(rows)),
        label,
        np.ones(len(rows)),
    )
    root = Tree.root()
    frontier = Frontier(np.array([0]), np.array([[0, 1]]), np.array([[5, 200]]))
    tree = root.split(
        frontier, *root.histogram(frontier, sample), np.array([False, True])
    )

    leaves = tree.route(sample.bins, sample.rows)
    left_masks = [numeric <= edge for edge in range(5)]
    left_masks += [
        np.isin(categorical, subset)
        for size in (1, 2)
        for subset in combinations(range(5), size)
    ]
    min_impurity = min(
        compute_weighted_gini(label[mask]) + compute_weighted_gini(label[~mask])
        for mask in left_masks
    )
    assert sum(
        compute_weighted_gini(label[leaves == leaf]) for leaf in set(leaves)
    ) == pytest.approx(min_impurity)
    assert tree.impurity_decrease(2).sum() == pytest.approx(
        compute_weighted_gini(label) - min_impurity
    )


@pytest.mark.parametrize("tracked", [False, True])
def test_cell_bootstrap_weight_mean_and_variance_match_row_count(tracked):
    block = CellBlock(
        0, tracked, np.zeros((1, 2), int), np.zeros(2, int), np.array([1, 400])
    )
    draws = np.array([block.cell_draws(5, tree) for tree in range(4_000)])
    assert np.allclose([draws.mean(axis=0), draws.var(axis=0)], [1, 400], rtol=0.1)


def test_histogram_uses_bounded_memory_and_matches_tree_traversal():
    rng = np.random.default_rng(0)
    widths = np.array([32, 3, 32, 10, 24, 8])
    n = 300_000
    bins = rng.integers(widths[:, None], size=(6, n))
    label = rng.integers(2, size=n)
    weight = rng.poisson(1, n)
    sample = Sample(bins, np.arange(n), label, weight, JointBins.of(bins, widths))
    tree = Tree.root()
    for depth in range(11):
        nodes = tree.open_nodes(depth)
        candidate_predictors = rng.integers(6, size=(len(nodes), 1))
        frontier = Frontier(nodes, candidate_predictors, widths[candidate_predictors])
        tracemalloc.start()
        slots, counts = tree.histogram(frontier, sample)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak_bytes < weight.nbytes

        leaves = tree.route(bins, sample.rows)
        expected = np.zeros((frontier.widths.sum(), 2), int)
        for node, [predictor], [offset] in zip(
            nodes, candidate_predictors, frontier.first_slots, strict=True
        ):
            node_rows = np.flatnonzero(leaves == node)
            np.add.at(
                expected,
                (offset + bins[predictor, node_rows], label[node_rows]),
                weight[node_rows],
            )
        assert np.array_equal(
            slots, np.flatnonzero(expected.any(axis=1))
        ) and np.array_equal(counts, expected[slots])
        tree = tree.split(frontier, slots, counts, np.ones(6, bool))


def test_stored_bootstrap_weights_match_draws_per_block_and_tree(spark):
    df = spark.range(100_000).select(
        least("id", lit(50)).alias("x"), (col("id") % 9 == 0).cast("int")
    )
    cells = Cells.of(df.toDF("x", "y"), "y", [Predictor("x", categorical=True)], 32)
    batches = with_bootstrap_draws(cells.blocks, 7, 3).toArrow().to_batches()
    for tree, sample in zip(
        [2, 0],
        iter_bootstrap_samples(batches, np.array(cells.binning.sizes), [2, 0]),
        strict=True,
    ):
        expected = np.hstack(
            [block.cell_draws(7, tree) for block in read_blocks(batches)]
        )
        assert np.array_equal(sample.weight, expected) and expected.max() > 2**16


def test_trees_depend_on_seed_but_not_on_partitioning(spark, medium_data):
    calls = modelling_calls(spark, medium_data)
    cells = Cells.of(calls, LABEL, CALL_TIME_PREDICTORS, SMALL_FOREST_SETTINGS.max_bins)
    [forest] = grow_forests(cells, SMALL_FOREST_SETTINGS)
    assert (
        cells.blocks.rdd.getNumPartitions() > 1
        and forest.settings.predictors_per_split == 2
    )
    assert_same_trees(
        forest,
        grow_forests(
            replace(cells, blocks=cells.blocks.coalesce(1)),
            SMALL_FOREST_SETTINGS,
            [4, 2],
        )[1],
    )
    assert_same_trees(
        forest,
        grow_forests(cells, replace(SMALL_FOREST_SETTINGS, max_depth=7))[0].cut(4),
    )
    assert_same_trees(
        forest,
        fit_forest(
            calls.repartition(3), LABEL, CALL_TIME_PREDICTORS, SMALL_FOREST_SETTINGS
        ),
    )
    with pytest.raises(AssertionError):
        assert_same_trees(
            forest, grow_forests(cells, replace(SMALL_FOREST_SETTINGS, seed=1))[0]
        )


def test_forest_learns_exact_rule_and_handles_unseen_and_null_values(spark):
    df = spark.range(900).select(
        (col("id") % 5).alias("kind"), (col("id") % 9).alias("size")
    )
    df = df.withColumn("y", (col("kind").isin(1, 3) | (col("size") > 6)).cast("int"))
    predictors = [Predictor("kind", categorical=True), Predictor("size")]
    forest = fit_forest(
        df, "y", predictors, replace(SMALL_FOREST_SETTINGS, predictors_per_split=2)
    )
    assert df.where(forest.votes() != 12 * col("y")).count() == 0
    edge_cases_df = create_small_dataframe(
        spark, [(77, 0), (77, 10**9), (None, 1), (1, None)], "kind bigint, size bigint"
    )
    assert [row[0] for row in edge_cases_df.select(forest.votes()).collect()] == [
        0,
        12,
        None,
        None,
    ]


def test_forest_supports_category_cardinality_above_int16_max(spark, monkeypatch):
    df = spark.range(400_000).select((col("id") % 40_000).alias("kind"))
    df = df.withColumn("y", (col("kind") % 3 == 0).cast("int"))
    forest = fit_forest(
        df,
        "y",
        [Predictor("kind", categorical=True)],
        ForestSettings(trees=5, max_depth=2),
    )
    forest, distinct_df = Forest.from_frame(forest.to_frame(spark)), df.distinct()
    assert max(tree.nbytes for tree in forest.trees) < 6_000
    assert distinct_df.where(forest.classify(forest.votes()) != col("y")).count() == 0
    indexed_votes = forest.votes()
    monkeypatch.setattr(trees, "MAX_INDEX_BYTES", 0)
    assert distinct_df.where(forest.votes() != indexed_votes).count() == 0


def test_partial_dependence_equals_mean_vote_with_one_predictor_fixed(
    spark, awkward_data, tmp_path
):
    result = jobs.forest_partial_dependence(
        spark, awkward_data, str(tmp_path), trees=6, max_depth=4
    ).collect()
    forest = jobs.load_model(spark, str(tmp_path))
    calls = load_usable_calls(awkward_data)
    nodes = forest.nodes(forest.to_frame(spark)).toArrow()
    assert (
        len(result)
        == calls.call_source.nunique() + calls.call_start_day.nunique() + 3 * 2 + 7 + 9
    )
    for name, value, n, vote_share in result:
        fixed_value = (
            value
            if name.startswith("call_")
            else int(value) * (86_400 if name in DURATIONS else 1)
        )
        assert (n, vote_share) == (
            len(calls),
            pytest.approx(
                count_forest_votes(nodes, calls.assign(**{name: fixed_value})).mean()
                / 6
            ),
        )


def test_rejects_invalid_settings_and_training_rows_with_nulls(spark):
    with pytest.raises(ValueError, match="a forest needs"):
        ForestSettings(max_depth=0)
    with pytest.raises(Exception, match="rows with nulls"):
        fit_forest(
            create_small_dataframe(spark, [(1, 1), (None, 0)], "x int, y int"),
            "y",
            [Predictor("x")],
            SMALL_FOREST_SETTINGS,
        )


def test_node_table_is_valid_and_reproduces_saved_model_votes(
    spark, awkward_data, tmp_path
):
    node_table = jobs.fit_forest(spark, awkward_data, str(tmp_path), trees=20).toArrow()
    nodes = node_table.to_pandas()
    assert set(nodes.tree) == set(range(1, 21))
    for _, tree in nodes.groupby("tree"):
        assert sorted(
            [1, *tree.left_child.dropna(), *tree.right_child.dropna()]
        ) == sorted(tree.node)
    assert (
        nodes[["threshold", "left_levels", "leaf_class"]].notna().sum(axis=1) == 1
    ).all()
    assert (nodes.predictor.isna() == nodes.leaf_class.notna()).all()

    votes = jobs.load_model(spark, str(tmp_path)).votes()
    calls = (
        modelling_calls(spark, awkward_data)
        .replace("app", "never seen")
        .withColumn("votes", votes)
        .toPandas()
    )
    assert (
        count_forest_votes(node_table, calls) == calls.votes
    ).all() and calls.votes.nunique() > 5


def test_new_calls_are_scored_with_saved_model_vote_share(
    spark, awkward_data, tmp_path
):
    result = jobs.vote_on_new_calls(
        spark, awkward_data, str(tmp_path), trees=10, max_depth=4
    ).toPandas()
    messages = run_sql(
        f"SELECT * FROM {with_predictors(LATEST_MESSAGES)}", awkward_data
    ).to_pandas()
    assert len(result) == len(messages) and result.probability.notna().equals(
        result.status == "scored"
    )
    forest = jobs.load_model(spark, str(tmp_path))
    scored = messages.merge(result.dropna())
    votes = count_forest_votes(forest.nodes(forest.to_frame(spark)).toArrow(), scored)
    assert (scored.probability == votes / 10).all() and (
        scored.flagged == (votes > 5)
    ).all()


def test_default_forest_has_expected_holdout_auc_and_cutoff_counts(spark, medium_data):
    predictions = jobs.predict_forest(spark, medium_data).toPandas()
    test_set = predictions[predictions.split == "test"]
    assert (
        len(predictions) == len(load_usable_calls(medium_data))
        and predictions.votes.between(0, 500).all()
    )
    assert (predictions.rf_predictions == (predictions.votes > 250)).all()
    assert 0.64 < brute_force_auc(test_set.votes, test_set.core_topic) < 0.74

    expected = [
        (percent, label, len(group), (group.votes > 5 * percent).sum())
        for percent in (30, 50, 70)
        for label, group in test_set.groupby("core_topic")
    ]
    assert collect_sorted_rows(jobs.forest_cutoff(spark, medium_data)) == expected


def test_holdout_labels_do_not_leak_into_predictions(spark, small_data, tmp_path):
    before_df = jobs.predict_forest(spark, small_data, trees=10)
    holdout_ids = [row.call_id for row in before_df.where("split <> 'train'").collect()]
    flip_labels_sql = f"SELECT * REPLACE (if(call_id IN {holdout_ids}, 1 - core_topic, core_topic) AS core_topic) FROM calls"
    after_df = jobs.predict_forest(
        spark,
        write_tables(tmp_path, calls=run_sql(flip_labels_sql, small_data)),
        trees=10,
    )
    assert collect_sorted_rows(after_df, "call_id", "votes") == collect_sorted_rows(
        before_df, "call_id", "votes"
    )


def test_out_of_bag_error_converges_as_trees_are_added(spark, medium_data):
    result = jobs.forest_out_of_bag(spark, medium_data).sort("trees").collect()
    assert [row.trees for row in result] == [10, 50, 100, 250, 500]
    assert all(
        previous.judged <= current.judged for previous, current in pairwise(result)
    )
    assert 0.98 < result[0].judged / result[0].n < 0.997
    assert (
        result[-1].judged == len(load_usable_calls(medium_data))
        and 0.33 < result[-1].error_rate < 0.39
    )


def test_out_of_bag_error_detects_overfitting_to_noise(spark):
    noise_df = spark.range(1_000).select(
        *(pmod(xxhash64("id", lit(c)), lit(999)).alias(c) for c in "abcy")
    )
    df = noise_df.withColumn("y", col("y") % 2)
    # Consider all predictors at each split so no node stops early because its sampled predictor is constant.
    deep_settings = ForestSettings(trees=40, max_depth=25, predictors_per_split=3)
    predictors = [Predictor(name) for name in "abc"]
    forest = fit_forest(df, "y", predictors, deep_settings)
    assert df.where(forest.classify(forest.votes()) != col("y")).count() < 20
    assert (
        0.44
        < out_of_bag_errors(df, "y", predictors, deep_settings, [40]).first().error_rate
        < 0.56
    )


def test_out_of_bag_membership_is_per_row_within_a_large_cell(spark):
    df = spark.range(30_000).select(
        lit(1).alias("x"), (col("id") % 10 == 0).cast("int").alias("y")
    )
    one_tree, all_trees = collect_sorted_rows(
        out_of_bag_errors(df, "y", [Predictor("x")], ForestSettings(trees=50), [1, 50])
    )
    assert one_tree[2] == pytest.approx(30_000 / np.e, rel=0.03) and all_trees == (
        50,
        30_000,
        30_000,
        0,
        3_000,
        0.1,
    )


def test_feature_importance_separates_informative_predictors_from_weekday(
    spark, medium_data
):
    importances = {
        row.predictor: row
        for row in jobs.forest_importance(spark, medium_data).collect()
    }
    assert set(importances) == set(PREDICTOR_COLUMNS) and sum(
        row.gini_share for row in importances.values()
    ) == pytest.approx(1)
    assert all(
        row.gini_share >= 0 and 0.64 < row.test_auc < 0.74
        for row in importances.values()
    )
    assert (
        importances["cancel_start"].auc_drop > 0.01
        and importances["call_source"].auc_drop > 0.01
    )
    assert abs(importances["call_start_day"].auc_drop) < 0.015


def test_tuning_validates_and_saves_only_the_best_forest(spark, medium_data, tmp_path):
    result = jobs.tune_forest(spark, medium_data, str(tmp_path)).collect()
    assert sorted(row[:2] for row in result) == [
        (num_predictors, depth) for num_predictors in (2, 4) for depth in (4, 8, 12)
    ]
    assert all(0.63 < row.test_auc < min(0.74, row.train_auc + 0.05) for row in result)
    [best] = [row for row in result if row.is_best]
    assert best.test_auc == max(row.test_auc for row in result)
    assert [row for row in result if row.validate_auc is not None] == [best]
    saved_model = jobs.load_model(spark, str(tmp_path))
    assert (
        saved_model.settings.predictors_per_split,
        saved_model.settings.max_depth,
        len(saved_model.trees),
    ) == best[:3]
