from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from riskframe.models import boosting, trees
from riskframe.models.boosting import BoostingSettings
from riskframe.models.features import FeatureSpace
from riskframe.models.trees import BoostedTrees
from riskframe.models.validation import HoldoutValidator, find_best_round
from riskframe.operators import encoders, tokens
from riskframe.operators.splits import holdout_flag
from riskframe.workspace import materialize
from tests.helpers import assert_rows_equal, rank_auc, settings

FEATURES = FeatureSpace(["noise", "size", "kind", "sometimes"], {"kind": 4})
FAST_SETTINGS = BoostingSettings(
    learning_rate=0.1, feature_share=0.75, max_depth=3, round_limit=20, patience=6
)


@pytest.fixture(scope="module")
def rows(spark):
    """Generate data whose targets depend on a numeric feature, two non-adjacent categories and missingness."""

    def uniform_sql(seed):
        return f"pmod(xxhash64(id, {seed}), 1000) / 1000D"

    features = spark.range(4000).selectExpr(
        "id",
        f"{uniform_sql(1)} AS noise",
        f"{uniform_sql(2)} AS size",
        "int(nullif(id % 6, 5)) AS kind",
        f"CASE id % 7 WHEN 0 THEN NULL WHEN 1 THEN double('NaN') ELSE {uniform_sql(3)} END AS sometimes",
    )
    risk_sql = "(size + if(kind IN (0, 2), 1, 0) + if(sometimes < 2, 0, 1))"
    return features.selectExpr(
        "*",
        f"100 * {risk_sql} + {uniform_sql(4)} AS amount",
        f"int({uniform_sql(5)} < pow({risk_sql} / 3, 2)) AS claim",
    )


def fit(rows, label, objective, chosen=FAST_SETTINGS):
    training_df = boosting.prepare_training_data(
        rows, FEATURES, "id", keep=["id", label]
    )
    return boosting.fit(
        training_df, FEATURES, label, objective, holdout_flag("id", 1), chosen
    )


def curve(rows, fit_result, label):
    return fit_result.curve(rows.where(holdout_flag("id", 1)), label)


def held_out(rows, model, label):
    return (
        rows.where(holdout_flag("id", 1))
        .select(F.col(label).alias("y"), model.prediction().alias("p"))
        .toPandas()
    )


@pytest.fixture(scope="module")
def classifier(rows):
    return fit(rows, "claim", "binary")


def test_classifier_learns_signal_with_unbiased_probabilities(rows, classifier):
    predictions = held_out(rows, classifier.model, "claim")
    assert (
        rank_auc(predictions.y, predictions.p)
        == pytest.approx(classifier.score)
        == max(curve(rows, classifier, "claim"))
    )
    assert classifier.score > 0.8
    assert predictions.p.between(0, 1).all() and predictions.p.mean() == pytest.approx(
        predictions.y.mean(), abs=0.03
    )


def test_validation_curve_matches_auc_at_each_round(rows, classifier):
    scores = curve(rows, classifier, "claim")
    for round_no in (1, 7):
        predictions = held_out(rows, classifier.model.up_to(round_no), "claim")
        assert rank_auc(predictions.y, predictions.p) == pytest.approx(
            scores[round_no - 1]
        )


def test_row_order_does_not_change_the_model(rows, classifier):
    assert fit(rows.repartition(3, "noise"), "claim", "binary") == classifier


def test_cluster_size_does_not_change_the_model(spark, rows, monkeypatch):
    monkeypatch.setattr(boosting, "_MIN_ROWS_PER_TASK", 2000)
    models = []
    for cores in (1, 5):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        with settings(spark, {"spark.sql.shuffle.partitions": cores}):
            models.append(
                fit(
                    rows.repartition(cores),
                    "claim",
                    "binary",
                    replace(FAST_SETTINGS, round_limit=4),
                ).model
            )
    assert models[0] == models[1]


def test_repeated_cache_eviction_does_not_change_the_model(spark, rows, classifier):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(fit, rows, "claim", "binary")
        while wait([future], timeout=0.5).not_done:
            for rdd_id in spark.sparkContext._jsc.getPersistentRDDs().keys():
                spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
                    rdd_id, True
                )
    assert future.result() == classifier


def test_exact_auc_is_computed_only_for_candidate_rounds(rows, classifier, monkeypatch):
    scored_rounds = []
    original_scores = HoldoutValidator.scores
    monkeypatch.setattr(
        HoldoutValidator,
        "scores",
        lambda self, rounds: scored_rounds.extend(rounds)
        or original_scores(self, rounds),
    )
    holdout_df = rows.where(holdout_flag("id", 1)).select(
        F.col("claim").alias("label"), FEATURES.values().alias("values")
    )
    assert HoldoutValidator(holdout_df, classifier.model).best_round(100) == (
        classifier.best_round,
        classifier.score,
    )
    assert len(scored_rounds) < classifier.best_round


@pytest.fixture(scope="module")
def holdout(rows):
    holdout_df = rows.where(holdout_flag("id", 1))
    return holdout_df.select(
        F.col("claim").alias("label"), FEATURES.values().alias("values")
    )


def test_increasing_auc_needs_one_bounds_pass_and_one_exact_pass(spark, monkeypatch):
    space = FeatureSpace(["id"])
    improving_trees = [
        {"feature": 0, "at_most": n, "yes": 1.0, "no": 0.0} for n in range(9)
    ]
    holdout_df = spark.range(20).select(
        F.expr("int(id < 9) AS label"), space.values().alias("values")
    )
    calls = []
    original_bounds = HoldoutValidator._auc_bounds
    original_scores = HoldoutValidator.scores
    monkeypatch.setattr(
        HoldoutValidator,
        "_auc_bounds",
        lambda self, rounds: calls.append([*rounds]) or original_bounds(self, rounds),
    )
    monkeypatch.setattr(
        HoldoutValidator,
        "scores",
        lambda self, rounds: calls.append([*rounds]) or original_scores(self, rounds),
    )
    assert HoldoutValidator(
        holdout_df, BoostedTrees("binary", space, 0.0, improving_trees)
    ).best_round(2) == (9, 1.0)
    assert calls == [list(range(1, 10)), [9]]


def test_bucket_counts_across_batches_and_tasks_bound_exact_auc(
    spark, holdout, classifier
):
    validator = HoldoutValidator(holdout.repartition(3), classifier.model)
    rounds = range(1, classifier.best_round + 1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        bounds = sorted(validator._auc_bounds(rounds).collect())
    assert [row.round_no for row in bounds] == list(rounds)
    for row, exact_auc in zip(bounds, validator.scores(rounds), strict=True):
        assert abs(row.estimate - exact_auc) <= row.error + 1e-12 < 0.005


@pytest.mark.parametrize("leaf", [1.0, 1e-6], ids=["narrow bounds", "wide bounds"])
def test_early_stopping_with_auc_bounds_matches_exact_scoring(holdout, leaf):
    size_split, missing_split = (
        {"feature": n, "at_most": threshold, "yes": 0.0}
        for n, threshold in [(1, 0.5), (3, -1.0)]
    )
    model_trees = [
        0.0,
        {**size_split, "no": leaf},
        0.0,
        0.0,
        {**missing_split, "no": -leaf},
        0.0,
    ]
    validator = HoldoutValidator(
        holdout, BoostedTrees("binary", FEATURES, 0.0001, model_trees)
    )
    exact_aucs = validator.scores(range(1, 7))
    assert [validator.best_round(patience) for patience in (2, 3)] == [
        (2, exact_aucs[1]),
        (5, exact_aucs[4]),
    ]


def test_learns_signal_from_rare_category_and_last_vocabulary_token(spark):
    common_tokens_sql = "array_join(transform(sequence(0, 29), i -> 'w' || (100 + pmod(xxhash64(id, i), 599))), ' ')"
    raw_df = spark.range(4000).selectExpr(
        "id",
        "if(id % 67 = 0, 'rarest', string(id % 39)) AS kind",
        f"{common_tokens_sql} || if(id % 53 = 0, ' zzz', '') AS note",
        "int(id % 67 = 0 OR id % 53 = 0) AS claim",
    )
    categories = materialize(
        encoders.fit_category_encoding(raw_df, "kind", min_rows=10)
    )
    token_columns = tokens.token_columns(
        tokens.build_vocabulary(raw_df, "note", min_rows=10), "note"
    )
    wide_df = tokens.expand_token_counts(
        encoders.encode_categories(raw_df, categories, {"code": "kind"}, "id"),
        token_columns,
    )
    space = FeatureSpace.from_categories(
        ["code", *token_columns["note"].values()], {"code": "kind"}, categories
    )
    assert (len(space.names), space.names[-1], space.n_codes) == (
        601,
        "note__zzz",
        {"code": 40},
    )

    training_df = boosting.prepare_training_data(
        wide_df, space, "id", keep=["id", "claim"]
    )
    fit_result = boosting.fit(
        training_df,
        space,
        "claim",
        "binary",
        holdout_flag("id", 1),
        replace(FAST_SETTINGS, round_limit=4),
    )
    assert (
        fit_result.score > 0.999
        and fit_result.model.importances()[0] > 0 < fit_result.model.importances()[-1]
    )


def test_high_cardinality_categorical_split_routes_every_code_correctly(spark):
    chosen = list(range(0, 900, 3))
    split = {"feature": 0, "among": chosen, "yes": 1.0, "no": 0.0}
    model = BoostedTrees("regression", FeatureSpace(["id"], {"id": 1000}), 0.0, [split])
    expected = [
        (code, float(not 0 <= code < 1000 or code + 1 in chosen))
        for code in range(-2, 1002)
    ]
    assert_rows_equal(spark.range(-2, 1002).select("id", model.prediction()), expected)


def test_model_save_load_round_trip(spark, classifier, tmp_path):
    classifier.model.save(spark, str(tmp_path / "model.json"))
    assert BoostedTrees.load(spark, str(tmp_path / "model.json")) == classifier.model


def test_each_tree_fits_residuals_of_previous_rounds(rows):
    regressor = fit(
        rows,
        "amount",
        "regression",
        replace(FAST_SETTINGS, row_share=1.0, round_limit=5),
    )
    training_df = rows.where(~holdout_flag("id", 1))
    margins_df = training_df.select(
        "amount",
        regressor.model.margins_after(range(1, 6), FEATURES.values()).alias("after"),
    )
    for prev_index in range(4):
        by_leaf = margins_df.selectExpr(
            f"round(after[{prev_index + 1}] - after[{prev_index}], 6) AS leaf", "*"
        ).groupBy("leaf")
        for leaf, residual in by_leaf.agg(
            F.expr(f"avg(amount - after[{prev_index}])")
        ).collect():
            assert leaf == pytest.approx(
                FAST_SETTINGS.learning_rate * residual, abs=1e-5
            )
    predictions = held_out(rows, regressor.model, "amount")
    assert regressor.score == pytest.approx(
        math.sqrt(((predictions.y - predictions.p) ** 2).mean())
    )
    assert (
        regressor.score < 0.75 * predictions.y.std()
        and regressor.ended_by == "round_limit"
    )


def test_boosting_stops_early_when_patience_is_exhausted(rows):
    inverted_holdout_df = rows.withColumn(
        "amount",
        F.when(holdout_flag("id", 1), 200 - F.col("amount")).otherwise(F.col("amount")),
    )
    fit_result = fit(
        inverted_holdout_df,
        "amount",
        "regression",
        replace(FAST_SETTINGS, round_limit=5000),
    )
    assert (
        fit_result.best_round,
        len(fit_result.later_trees),
        fit_result.ended_by,
    ) == (1, FAST_SETTINGS.patience, "patience")


@pytest.mark.parametrize(
    "condition", ["claim = 0", "false"], ids=["one class", "no rows"]
)
def test_single_class_or_empty_input_produces_constant_model(rows, condition):
    fit_result = fit(rows.where(condition), "claim", "binary")
    assert (
        fit_result.best_round,
        curve(rows.where(condition), fit_result, "claim"),
    ) == (1, [None] * (1 + FAST_SETTINGS.patience))
    assert fit_result.model.importances() == [0.0] * 4
    assert held_out(rows, fit_result.model, "claim").p.between(0, 1e-5).all()


def test_best_round_prefers_earliest_tie_and_ignores_gains_beyond_patience():
    def get_best_round(scores, maximize):
        return find_best_round(
            lambda rounds: {n: scores[n - 1] for n in rounds}, len(scores), 2, maximize
        )

    assert get_best_round([0.5, 0.7, 0.7, 0.6, 0.9], maximize=True) == (2, 0.7)
    assert get_best_round([0.5, 0.4, 0.6, 0.5, 0.9], maximize=True) == (5, 0.9)
    assert get_best_round([3.0, 2.0, 2.5], maximize=False) == (2, 2.0)


def test_extracted_trees_match_mllib_predictions(spark, rows):
    vectors = rows.select(
        "*",
        array_to_vector(FEATURES.values()).alias(
            "features", metadata=FEATURES.attributes()
        ),
    )
    forest = RandomForestRegressor(
        labelCol="amount", numTrees=4, maxDepth=6, seed=1
    ).fit(vectors)
    model = BoostedTrees(
        "regression", FEATURES, 0.0, trees.extract_trees(spark, forest, [1 / 4] * 4)
    )
    assert_rows_equal(
        rows.select("id", model.prediction()),
        forest.transform(vectors).select("id", "prediction"),
    )


def test_ensembles_average_predictions_and_importances(spark, rows):
    size_model = BoostedTrees(
        "binary",
        FEATURES,
        0.0,
        [{"feature": 1, "at_most": 2.0, "yes": math.log(3), "no": 0.0}],
    )
    constant_model = BoostedTrees("binary", FEATURES, 0.0, [0.0])
    assert rows.select(trees.mean_prediction([size_model, constant_model])).first()[
        0
    ] == pytest.approx((0.75 + 0.5) / 2)
    ranked_features = trees.rank_features(spark, [size_model, constant_model], top=3)
    assert_rows_equal(
        ranked_features,
        [("size", 2, 0.5, 1), ("noise", 1, 0.0, 2), ("kind", 3, 0.0, 3)],
    )


def test_large_tables_are_fitted_in_few_partitions_of_bounded_size():
    space = FeatureSpace([f"x{i}" for i in range(600)])
    assert [
        boosting._choose_task_count(n_rows, space) for n_rows in (0, 200_000, 2_000_000)
    ] == [1, 4, 24]
    assert 10**9 / boosting._choose_task_count(10**9, space) * 4 * 600 < 256 << 20


def test_predictions_read_only_split_features(table):
    categorical_split = {"feature": 2, "among": [1], "yes": 1.0, "no": 2.0}
    numeric_split = {"feature": 3, "at_most": -5.0, "yes": 10.0, "no": 20.0}
    ensemble = [
        BoostedTrees("regression", FEATURES, 0.0, [tree])
        for tree in (categorical_split, numeric_split)
    ]
    pruned_df = table(
        "id int, kind int, sometimes double",
        [(1, 0, 0.5), (2, 9, None), (3, None, math.inf)],
    )
    assert_rows_equal(
        pruned_df.select("id", trees.mean_prediction(ensemble)),
        [(1, 10.5), (2, 6.0), (3, 6.0)],
    )


def test_validation_curve_reads_only_split_features(table):
    first_tree = {"feature": 1, "at_most": 0.5, "yes": 0.0, "no": 1.0}
    later_tree = {"feature": 3, "at_most": 0.5, "yes": 0.0, "no": 2.0}
    fit_result = boosting.FitResult(
        BoostedTrees("binary", FEATURES, 0.0, [first_tree]),
        0.75,
        [later_tree],
        "round_limit",
        9,
        3,
    )
    pruned_df = table(
        "claim int, size double, sometimes double",
        [(0, 0.0, 0.0), (1, 1.0, 0.0), (1, 0.0, 1.0)],
    )
    assert fit_result.curve(pruned_df, "claim") == [0.75, 1.0]


def test_sparse_and_expanded_token_counts_produce_same_vectors(table):
    texts = table(
        "id int, size double, note string",
        [(1, 2.0, "bb aa bb"), (2, None, "zz"), (3, 0.0, None)],
    )
    token_columns = {"note": {"aa": "note__aa", "bb": "note__bb"}}
    space = FeatureSpace(["size", "note__aa", "note__bb"])
    packed_columns = {"note": ["note__aa", "note__bb"]}
    sparse_df = tokens.count_vectors(texts, token_columns)
    expected_df = boosting.prepare_training_data(
        tokens.expand_token_counts(texts, token_columns), space, "id", "id"
    )
    assert (
        boosting.prepare_training_data(
            sparse_df, space, "id", "id", packed_columns
        ).collect()
        == expected_df.collect()
    )
    with pytest.raises(ValueError, match="last"):
        boosting.prepare_training_data(
            sparse_df, space.subset([1, 2, 0]), "id", "id", packed_columns
        )


def test_filtering_training_rows_preserves_partitioning_and_order(rows, monkeypatch):
    monkeypatch.setattr(boosting, "_MIN_ROWS_PER_TASK", 1000)
    postfiltered_df = boosting.prepare_training_data(
        rows, FEATURES, "id", ["id", "claim"]
    ).where("claim = 1")
    prefiltered_df = boosting.prepare_training_data(
        rows, FEATURES, "id", ["id", "claim"], needed="claim = 1"
    )
    results = [
        df.withColumn("task", F.spark_partition_id()).collect()
        for df in (prefiltered_df, postfiltered_df)
    ]
    assert results[0] == results[1] and {row.task for row in results[0]} == {0, 1, 2, 3}


@pytest.mark.parametrize("n_leaves", [256, 257])
def test_every_leaf_of_large_tree_is_reachable(spark, n_leaves):
    def build_tree(low, high):
        middle = (low + high) // 2
        if low == high:
            return float(low)
        return {
            "feature": 1,
            "at_most": middle,
            "yes": build_tree(low, middle),
            "no": build_tree(middle + 1, high),
        }

    model = BoostedTrees(
        "regression", FeatureSpace(["unused", "id"]), 0.5, [build_tree(0, n_leaves - 1)]
    )
    assert_rows_equal(
        spark.range(n_leaves).select("id", model.prediction()),
        [(i, i + 0.5) for i in range(n_leaves)],
    )
