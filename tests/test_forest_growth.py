"""Forest training uses all rows, in bounded-size blocks, with no per-row, per-tree state."""

import datetime as dt
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql.functions import col

from shelfwave.columns import FEATURES, NODE_COLUMNS, TARGET
from shelfwave.models import classifier, growth, store_forests
from shelfwave.models.backtest import rolling_origin_backtest
from shelfwave.models.forest import Forest
from shelfwave.models.histograms import BinnedBlock, find_best_splits
from shelfwave.models.training import (
    ForestSettings,
    feature_importance,
    fit_forest,
    save_forest,
)
from shelfwave.plans import training
from tests.rows import DEFAULT_START_DATE, make_readings_df, make_series

TINY_FOREST_SETTINGS = ForestSettings(n_estimators=3, max_depth=2, n_partitions=2)


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    pdf = pd.DataFrame(
        np.random.default_rng(1).integers(1, 8, (2_000, 7)), columns=FEATURES
    )
    pdf[TARGET] = 10.0 * (pdf.rolling_mean_7 > 5) + 2.0 * (pdf.dow > 3)
    return pdf.assign(
        date=DEFAULT_START_DATE, store_id="S", item_id="I", demand=pdf.index
    )


@pytest.fixture(scope="module")
def train(spark, rows):
    return spark.createDataFrame(rows.assign(split="train"))


@pytest.fixture(scope="module")
def fitted(train):
    return fit_forest(train, TINY_FOREST_SETTINGS)


def test_block_count_scales_with_rows_and_all_rows_are_used(train, rows, monkeypatch):
    monkeypatch.setattr(growth, "BLOCK_ROWS", 500)
    assert [TINY_FOREST_SETTINGS.partitions_for(n) for n in (1, 2_000, 20_000)] == [
        2,
        4,
        40,
    ]
    nodes = fit_forest(train, TINY_FOREST_SETTINGS).nodes
    assert nodes[nodes.node_no == 1].n.tolist() == pytest.approx([2_000] * 3, rel=0.1)
    assert Forest(nodes).predict(rows) == pytest.approx(rows[TARGET].to_numpy())


def test_level_histograms_sum_to_root_histogram():
    rng = np.random.default_rng(2)
    block = BinnedBlock(
        rng.integers(0, 64, (7, 40_001), np.uint16), rng.random(40_001), 64
    )
    splits = {node: (node.bit_length(), 31) for node in range(1, 16)}
    _, (root_hist,) = block.histograms(splits, 0, [5])
    nodes, level_hists = block.histograms(splits, 4, [5])
    assert nodes == list(range(16, 32))
    assert np.allclose(level_hists.sum(axis=0), root_hist)
    assert not level_hists[0, 1:5, 32:].any() and not level_hists[-1, 1:5, :32].any()


def test_extreme_label_causes_no_precision_loss_in_sibling_node():
    best_splits = find_best_splits(np.array([[[5 + 5e200j, 5 + 10j]]]), min_leaf_rows=5)
    assert best_splits["right_value"].tolist() == [2]


def test_feature_importance_is_share_of_squared_error_reduction(spark, fitted, rows):
    assert set(fitted.nodes.feature) == {"rolling_mean_7", "dow", "leaf"}
    importances = {
        row.feature: row.importance
        for row in feature_importance(spark, fitted).collect()
    }
    dow_variance_share = (2.0 * (rows.dow > 3)).var() / rows[TARGET].var()
    assert importances["dow"] == pytest.approx(dow_variance_share, abs=0.005)
    assert importances["dow"] + importances["rolling_mean_7"] == pytest.approx(1)


def test_fit_forest_raises_on_empty_training_set(train):
    with pytest.raises(ValueError, match="without train rows"):
        fit_forest(train.limit(0), TINY_FOREST_SETTINGS)


def test_backtest_fold_sizes_blocks_from_full_training_row_count(spark, monkeypatch):
    row_counts = []
    monkeypatch.setattr(
        ForestSettings, "partitions_for", lambda _, n: row_counts.append(n) or 2
    )
    silver = make_readings_df(spark, make_series([1, 9] * 100))
    (fold,) = rolling_origin_backtest(
        silver, [dt.date(2014, 6, 1)], settings=TINY_FOREST_SETTINGS
    ).collect()
    assert (row_counts, fold.mae) == ([fold.n_train], 0)


def test_mllib_loads_saved_forest_with_all_nodes_and_gains(spark, fitted, tmp_path):
    save_forest(spark, fitted, str(tmp_path / "model"))
    loaded = RandomForestRegressionModel.load(str(tmp_path / "model"))
    assert loaded.totalNumNodes == len(fitted.nodes)
    importances = {
        row.feature: row.importance
        for row in feature_importance(spark, fitted).collect()
    }
    assert dict(zip(FEATURES, loaded.featureImportances.toArray())) == pytest.approx(
        importances
    )


def test_bootstrap_samples_differ_by_tree_and_match_leaf_counts(fitted):
    nodes = fitted.nodes
    sample_sizes = nodes[nodes.node_no == 1].n.tolist()
    assert len(set(sample_sizes)) > 1
    assert (
        nodes[nodes.feature == "leaf"].groupby("tree_no").n.sum().tolist()
        == sample_sizes
    )


def test_unskewed_stores_shuffle_once_without_materializing(train, monkeypatch, capsys):
    monkeypatch.setattr(
        store_forests, "materialize", lambda _: pytest.fail("rows were staged")
    )
    nodes = store_forests.fit_store_forests(
        train, store_forests.count_rows_by_store(train), settings=TINY_FOREST_SETTINGS
    )
    nodes.explain()
    assert capsys.readouterr().out.count("REPARTITION") == 1
    assert nodes.count() == 3 * 7


def test_bootstrap_samples_are_independent_of_n_estimators(train, fitted):
    single_tree = fit_forest(
        train, ForestSettings(n_estimators=1, max_depth=2, n_partitions=2)
    )
    pd.testing.assert_frame_equal(
        single_tree.nodes[NODE_COLUMNS],
        fitted.nodes.query("tree_no == 0")[NODE_COLUMNS],
    )


def test_classifier_partition_count_scales_with_rows(train, monkeypatch):
    partition_counts = []
    original_layout = classifier.laid_out_for_trees
    monkeypatch.setattr(growth, "BLOCK_ROWS", 500)
    monkeypatch.setattr(
        classifier,
        "laid_out_for_trees",
        lambda rows, n: partition_counts.append(n) or original_layout(rows, n),
    )
    labelled_df = train.withColumn(classifier.LABEL, (col("dow") > 5).cast("int"))
    classifier.fit_shock_classifier(labelled_df, TINY_FOREST_SETTINGS)
    assert partition_counts == [4]


def test_bundled_feature_histograms_match_single_feature_histograms():
    rng = np.random.default_rng(3)
    bins = rng.integers(
        0, [[64], [2], [3], [64], [2], [12], [1]], (7, 60_000), np.uint16
    )
    bins[6], labels = bins[5] // 4, rng.random(60_000)
    _, (bundled_hists,) = BinnedBlock(bins, labels, 64).histograms({}, 0, [5])
    for feature_idx, histogram in enumerate(bundled_hists):
        _, ((expected,),) = BinnedBlock(bins[[feature_idx]], labels, 64).histograms(
            {}, 0, [5]
        )
        assert np.allclose(histogram, expected)


@pytest.mark.parametrize("spike", [20.0, 1e200])
def test_histogram_subtraction_yields_same_forest(spark, rows, monkeypatch, spike):
    noisy_target = rows[TARGET] + np.random.default_rng(4).random(len(rows))
    train = spark.createDataFrame(
        rows.assign(**{TARGET: noisy_target.mask(rows.index < 3, spike)})
    )
    settings = ForestSettings(n_estimators=3, max_depth=5, n_partitions=2)
    expected = fit_forest(train, settings).nodes

    plans, original_ship = [], growth.ship
    monkeypatch.setattr(
        growth,
        "ship",
        lambda plan, limit: plans.append(plan) or original_ship(plan, limit),
    )
    monkeypatch.setattr(growth, "MIN_PARENT_ROWS", 100)
    actual = fit_forest(train, settings).nodes
    assert (
        sum(
            len(nodes) for _, derived_nodes in plans for nodes in derived_nodes.values()
        )
        >= 6
    )
    columns = [*NODE_COLUMNS, "n"]
    pd.testing.assert_frame_equal(
        actual[columns], expected[columns], rtol=1e-10, atol=0
    )


@pytest.mark.parametrize(("n_edges", "bytes_per_bin"), [(63, 1), (300, 2)])
def test_blocks_store_all_rows_in_smallest_bin_dtype(train, n_edges, bytes_per_bin):
    edges = np.linspace(0, 7.5, n_edges)
    df = train.select(*FEATURES, TARGET, col("demand").alias("draw"))
    blocks = growth._build_blocks(df, [edges] * 7, np.arange(1.0, 8), 3).collect()
    assert sum(len(block.bins) for block in blocks) == 2_000 * 7 * bytes_per_bin
    bins = np.hstack(
        [growth._deserialize_block(block.bins, block.labels)[0] for block in blocks]
    )
    expected = np.searchsorted(edges, train.select(*FEATURES).toPandas())
    assert sorted(bins.T.tolist()) == sorted(expected.tolist())


def test_predict_keeps_only_current_tree_level_in_memory():
    depth = 40
    split_nodes = [
        (0, 2**level - 1, "lag_1", level, 0.0) for level in range(1, depth + 1)
    ]
    leaves = [
        (0, 2 ** (level + 1) - 2, "leaf", 0, level) for level in range(1, depth + 1)
    ]
    last_leaf = (0, 2 ** (depth + 1) - 1, "leaf", 0, 99.0)
    forest = Forest(
        pd.DataFrame([*split_nodes, *leaves, last_leaf], columns=NODE_COLUMNS)
    )
    values = [-np.inf, np.nan, 7.0, np.nextafter(7, 8), 40.0, np.inf] * 5_000
    features = pd.DataFrame({name: values for name in FEATURES})

    tracemalloc.start()
    forecasts = forest.predict(features)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert forecasts.tolist() == [1, 1, 7, 8, 40, 99] * 5_000
    assert peak_bytes < depth * forecasts.nbytes


@pytest.mark.parametrize("depth", [0, 1, 2])
def test_truncated_forest_matches_forest_fitted_at_same_size(train, fitted, depth):
    smaller_settings = ForestSettings(n_estimators=2, max_depth=depth, n_partitions=2)
    expected = fit_forest(train, smaller_settings).nodes
    pd.testing.assert_frame_equal(
        fitted.cut_to(smaller_settings).nodes, expected, check_exact=True
    )
    with pytest.raises(ValueError, match="not part of"):
        fitted.cut_to(smaller_settings).cut_to(TINY_FOREST_SETTINGS)


def test_tuning_fits_shared_trees_once(awkward, monkeypatch):
    depths = []
    original_block_sums = growth._block_sums

    def spy_block_sums(blocks, grown, depth, settings):
        depths.append(depth)
        return original_block_sums(blocks, grown, depth, settings)

    monkeypatch.setattr(growth, "_block_sums", spy_block_sums)
    runs = training.tune_hyperparameters(
        awkward.warehouse_with_gold(), n_estimators=(2,), max_depths=(1, 2)
    )
    assert depths == [0, 1]
    assert sorted(run.settings.max_depth for run in runs) == [1, 2]
    assert runs[0].metrics != runs[1].metrics
