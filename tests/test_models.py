"""Test held-out accuracy of the churn and valuation models, and check derived outputs against plain Python."""

from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.comparing import (
    read_csv_export,
    get_file_mtimes,
    find_report_dir,
    collect_sorted_rows,
)
from tests.datasets import frame
from tillbook.operators import evaluation
from tillbook.operators.learning import ModelStore, random_split, with_stratified_split
from tillbook.plans.churn import jobs as churn_jobs
from tillbook.plans.churn import model as churn
from tillbook.plans.etl import jobs as etl_jobs
from tillbook.plans.players import jobs as player_jobs
from tillbook.plans.players import valuation
from tillbook.sources.tables import read_table

SMALL_BOOSTING_CONFIG = valuation.BoostingParams(trees=4)


def brute_force_auc(labels, scores) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean() + 1
    ) / 2


def r_squared(actual, predicted) -> float:
    actual = np.array(actual, float)
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)


@pytest.fixture(scope="module")
def churn_model(spark, sample_dir) -> churn.ChurnModel:
    return churn.train(read_table(spark, sample_dir, "subscribers"))


@pytest.fixture(scope="module")
def value_model(spark, sample_dir) -> valuation.Valuation:
    """Train with a fifth of the default number of trees, which must still meet the accuracy target."""
    return valuation.train(
        read_table(spark, sample_dir, "players"), valuation.BoostingParams(trees=60)
    )


def test_split_holds_out_20_percent_of_each_label(churn_model):
    counts = Counter(collect_sorted_rows(churn_model.scored, "label", "split"))
    for label in (0, 1):
        assert (
            abs(
                counts[label, "test"]
                - (counts[label, "test"] + counts[label, "train"]) / 5
            )
            <= 0.5
        )


def test_stratified_split_handles_small_and_null_strata_regardless_of_partitioning(
    spark, spread_out
):
    rows = list(enumerate([0] * 53 + [1] * 2 + [None] * 10))
    default_rows, distributed_rows = (
        collect_sorted_rows(
            with_stratified_split(
                frame(session, "id long, label int", rows), "id", "label"
            )
        )
        for session in (spark, spread_out)
    )
    assert default_rows == distributed_rows
    assert [row[:2] for row in default_rows] == rows
    assert Counter(label for _, label, split in default_rows if split == "test") == {
        0: 11,
        None: 2,
    }


def test_churn_metrics_match_reference_and_meet_auc_target(churn_model):
    held_out = collect_sorted_rows(
        churn_model.scored.where("split = 'test'"), "label", "churn_prob"
    )
    confusion = Counter((label, int(score > 0.5)) for label, score in held_out)
    report = churn_model.evaluation().collect()
    assert [row["class"] for row in report] == [0, 1]
    for class_id, row in enumerate(report):
        assert row.auc == pytest.approx(brute_force_auc(*zip(*held_out)))
        assert row.auc >= 0.75
        assert (row.predicted_0, row.predicted_1) == (
            confusion[class_id, 0],
            confusion[class_id, 1],
        )
        assert row.precision == pytest.approx(
            confusion[class_id, class_id]
            / (confusion[0, class_id] + confusion[1, class_id])
        )
        assert row.recall == pytest.approx(confusion[class_id, class_id] / row.support)
        assert row.f1 == pytest.approx(2 / (1 / row.precision + 1 / row.recall))
        assert row.accuracy == pytest.approx(
            (confusion[0, 0] + confusion[1, 1]) / len(held_out)
        )


def test_known_churn_drivers_rank_high_in_feature_importance(churn_model):
    ranked = collect_sorted_rows(
        churn_model.importances(), "rank", "feature", "importance"
    )
    assert [rank for rank, *_ in ranked] == list(range(1, 11))
    assert sum(importance for *_, importance in ranked) == pytest.approx(1)
    top_features = {feature for _, feature, _ in ranked[:5]}
    assert top_features >= {"support_calls", "late_payments", "tenure_months"}
    assert not top_features & {"region", "channel"}


def test_churn_report_lists_top_risk_decile_reproducibly(
    spark, sample_dir, churn_model, tmp_path
):
    high_risk_df = churn_jobs.analysis_report(spark, sample_dir, str(tmp_path))
    scores = collect_sorted_rows(churn_model.scored, "customer_id", "churn_prob")
    threshold = np.quantile([score for _, score in scores], 0.9)
    assert collect_sorted_rows(high_risk_df, "customer_id", "churn_prob") == [
        row for row in scores if row[1] >= threshold
    ]

    exported_scores = [
        float(row["churn_prob"])
        for row in read_csv_export(find_report_dir(tmp_path) / "high_risk_customers")
    ]
    assert exported_scores == sorted(
        (score for _, score in scores if score >= threshold), reverse=True
    )
    findings = (find_report_dir(tmp_path) / "findings.txt").read_text()
    expected = churn_jobs.findings(spark, sample_dir).first()
    assert "Held-out AUC: 0." in findings
    assert (
        f"Basic plan: {expected.basic_rate_pct:.1f}%\nPremium plan: {expected.premium_rate_pct:.1f}%"
        in findings
    )
    assert (
        f"Riskiest region: {expected.riskiest_region} ({expected.riskiest_region_rate_pct:.1f}%)"
        in findings
    )


def test_saved_churn_model_scores_known_and_unseen_rows_without_refitting(
    spark, sample_dir, churn_model, tmp_path
):
    model_dir = str(tmp_path / "model")
    churn_model.save(ModelStore(spark, model_dir))
    saved_mtimes = get_file_mtimes(model_dir)
    expected = collect_sorted_rows(
        churn_model.scored, "customer_id", "churn_prob", "prediction"
    )
    with patch.object(churn, "fit_trees", side_effect=AssertionError("fitted again")):
        assert (
            collect_sorted_rows(
                churn_jobs.score_subscribers(
                    spark, sample_dir, model_dir, str(tmp_path)
                )
            )
            == expected
        )
        assert collect_sorted_rows(
            churn_jobs.model_roc(spark, sample_dir, model_dir=model_dir)
        ) == collect_sorted_rows(churn_model.roc())

    known_df = read_table(spark, sample_dir, "subscribers").where(
        f"customer_id = {expected[0][0]}"
    )
    unseen_df = frame(
        spark,
        "subscribers",
        [{"customer_id": -2}, {"customer_id": -1, "plan": "Aardvark"}],
    )
    null_row, unseen_plan_row, known_row = collect_sorted_rows(
        churn.ChurnModel.load(ModelStore(spark, model_dir)).score(
            known_df.union(unseen_df)
        )
    )
    assert 0 < null_row[1] == unseen_plan_row[1] < 1
    assert known_row == expected[0]
    assert get_file_mtimes(model_dir) == saved_mtimes


def test_saved_value_model_reproduces_predictions_and_importances(
    spark, sample_dir, value_model, tmp_path
):
    value_model.save(ModelStore(spark, str(tmp_path)))
    predictions_df = player_jobs.price_players(spark, sample_dir, str(tmp_path))
    assert collect_sorted_rows(predictions_df) == collect_sorted_rows(
        value_model.scored, *predictions_df.columns
    )
    importances_df = player_jobs.feature_importance(spark, sample_dir, str(tmp_path))
    assert collect_sorted_rows(
        importances_df, "feature", "rank"
    ) == collect_sorted_rows(value_model.importances(), "feature", "rank")


def test_scores_all_single_class_edge_case_subscribers_after_etl_load(
    spark, awkward_dir
):
    # An ETL load observes row counts, after which Spark can no longer serialize the session that a model references.
    etl_jobs.clean_customers(spark, awkward_dir)
    retained_df = read_table(spark, awkward_dir, "subscribers").where("churned != 1")
    model = churn.train(retained_df, trees=3)
    assert (
        collect_sorted_rows(model.scored, "churn_prob", "prediction")
        == [(0, 0)] * retained_df.count()
    )
    assert model.riskiest().count() == retained_df.count()
    assert collect_sorted_rows(model.importances().select("importance").distinct()) == [
        (0,)
    ]
    assert collect_sorted_rows(model.evaluation(), "class", "f1", "auc") == [
        (0, 1, None),
        (1, 0, None),
    ]


def test_training_on_empty_input_raises(spark, empty_dir):
    with pytest.raises(ValueError, match="no rows to learn"):
        churn_jobs.model_scores(spark, empty_dir)


def test_roc_curve_has_one_point_per_distinct_score(spread_out):
    rows = [(i % 3 % 2, i * 7 % 23 / 23) for i in range(100)]
    scored_df = frame(spread_out, "label int, score double", rows)
    positives = sum(label for label, _ in rows)
    expected = [(0, None, 0, 0, 0, 0)]
    for point, threshold in enumerate(
        sorted({score for _, score in rows}, reverse=True), start=1
    ):
        counts = Counter(label for label, score in rows if score >= threshold)
        expected.append(
            (
                point,
                threshold,
                counts[1],
                counts[0],
                counts[1] / positives,
                counts[0] / (100 - positives),
            )
        )
    thresholds_df = evaluation.threshold_counts(scored_df, "label", "score")
    assert collect_sorted_rows(evaluation.roc_curve(thresholds_df)) == expected
    auc = evaluation.area_under_roc(thresholds_df).first().auc
    assert auc == pytest.approx(brute_force_auc(*zip(*rows)))


def test_value_model_metrics_match_reference_and_meet_r2_target(
    spark, sample_dir, value_model
):
    players = collect_sorted_rows(
        value_model.scored,
        "split",
        "market_value_m",
        "predicted_value_m",
        "value_gap_m",
    )
    assert len(players) == read_table(spark, sample_dir, "players").count()
    for split, value, predicted, gap in players:
        assert predicted == round(predicted, 2)
        assert (
            gap is None
            if split == "unlabelled"
            else gap == round(predicted - float(value), 2)
        )

    _, actual, predicted, gaps = zip(
        *(player for player in players if player[0] == "test")
    )
    metrics = value_model.held_out_metrics().first()
    assert 0.15 <= len(actual) / (len(actual) + value_model.trees.training_rows) <= 0.25
    assert tuple(metrics) == pytest.approx(
        (len(actual), r_squared(actual, predicted), np.mean(np.abs(gaps)))
    )
    assert metrics.r2 >= 0.6


def test_league_outranks_preferred_foot_in_feature_importance(value_model):
    ranks = dict(collect_sorted_rows(value_model.importances(), "feature", "rank"))
    assert sorted(ranks.values()) == list(range(1, 23))
    assert ranks["league"] <= 5 < ranks["preferred_foot"]


def test_mispriced_players_have_largest_value_gaps(value_model):
    gaps = collect_sorted_rows(
        value_model.scored.dropna(subset=["value_gap_m"]), "player_id", "value_gap_m"
    )
    gaps.sort(key=lambda row: -abs(row[1]))
    mispriced = collect_sorted_rows(
        valuation.find_mispriced_players(value_model.scored),
        "side",
        "list_rank",
        "player_id",
    )
    assert mispriced == [
        *(
            ("overvalued", rank, key)
            for rank, key in zip(range(1, 11), (key for key, gap in gaps if gap < -3))
        ),
        *(
            ("undervalued", rank, key)
            for rank, key in zip(range(1, 16), (key for key, gap in gaps if gap > 3))
        ),
    ]


def test_mean_prediction_is_close_to_market_value_per_position(value_model):
    labelled_pdf = value_model.scored.dropna(subset=["market_value_m"]).toPandas()
    values = labelled_pdf[["market_value_m", "predicted_value_m"]].astype(float)
    means = values.groupby(labelled_pdf["position"]).mean()
    summary = valuation.position_summary(value_model.scored).collect()
    assert len(summary) == len(means)
    for row in summary:
        assert [row.avg_actual, row.avg_predicted] == pytest.approx(
            list(means.loc[row.position]), abs=0.00501
        )
        assert row.avg_predicted == pytest.approx(row.avg_actual, rel=0.1)


def test_held_out_labels_do_not_leak_into_training(spark, awkward_dir):
    players_df = read_table(spark, awkward_dir, "players")
    factor = when(random_split("player_id") == "test", 1000).otherwise(1)
    perturbed_df = players_df.withColumn(
        "market_value_m", col("market_value_m") * factor
    )
    expected_df, actual_df = (
        valuation.train(df, SMALL_BOOSTING_CONFIG).scored
        for df in (players_df, perturbed_df)
    )
    assert collect_sorted_rows(
        expected_df, "player_id", "predicted_value_m"
    ) == collect_sorted_rows(actual_df, "player_id", "predicted_value_m")


def test_cross_validation_excludes_test_fold_from_training(spark):
    # Only the second contiguous fold has high-value players, so predicting their values would indicate leakage.
    values = [None, *[1] * 5, *[101] * 5, *[1] * 12]
    records = [
        {"player_id": key, "age": key, "market_value_m": value}
        for key, value in enumerate(values)
    ]
    players_df = frame(spark, "players", records)
    folds = collect_sorted_rows(
        valuation.cross_validate(players_df, SMALL_BOOSTING_CONFIG),
        "fold",
        "train_rows",
        "test_rows",
        "mae",
    )
    assert [fold[:3] for fold in folds] == [
        (1, 17, 5),
        (2, 17, 5),
        (3, 18, 4),
        (4, 18, 4),
        (5, 18, 4),
    ]
    assert folds[1][3] == pytest.approx(100)


def test_cross_validation_reports_r2_mean_and_std(spark, sample_dir):
    folds = valuation.cross_validate(
        read_table(spark, sample_dir, "players"), SMALL_BOOSTING_CONFIG
    ).collect()
    scores = [fold.r2 for fold in folds]
    assert min(scores) > 0
    assert [(fold.mean_r2, fold.std_r2) for fold in folds] == [
        pytest.approx((np.mean(scores), np.std(scores)))
    ] * 5


def test_valuation_report_handles_edge_case_players(spark, awkward_dir, tmp_path):
    report_df = player_jobs.valuation_report(
        spark, awkward_dir, str(tmp_path), SMALL_BOOSTING_CONFIG
    )
    assert report_df.select("test_r2").distinct().count() == 1
    output_names = {path.name for path in find_report_dir(tmp_path).iterdir()}
    assert output_names > {
        "undervalued",
        "overvalued",
        "position_summary",
        "league_summary",
        "feature_importance",
    }
    assert (
        "Undervalued players: "
        in (find_report_dir(tmp_path) / "findings.txt").read_text()
    )
