from itertools import product

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.sql.functions import col

from reelstats.operators import evaluation
from reelstats.queries import box_office as queries
from reelstats.queries import box_office_sql
from reelstats.queries.inputs import load_clean_films
from reelstats.session import create_local_df
from tests.support import run_sql


@pytest.fixture(scope="module")
def films(spark, medium_dir):
    return load_clean_films(spark, medium_dir)


def test_metrics_match_mllib_evaluators(spark):
    rng = np.random.default_rng(0)
    pairs = (rng.random((200, 2)) < [0.7, 0.4]).astype(float).tolist()
    predictions_df = create_local_df(spark, pairs, "label double, prediction double")
    for metric, evaluator in [
        (evaluation.rmse, RegressionEvaluator(metricName="rmse")),
        (evaluation.r2, RegressionEvaluator(metricName="r2")),
        (evaluation.accuracy, MulticlassClassificationEvaluator(metricName="accuracy")),
        (evaluation.weighted_f1, MulticlassClassificationEvaluator(metricName="f1")),
    ]:
        actual = predictions_df.agg(metric(col("label"), col("prediction"))).first()[0]
        assert actual == pytest.approx(evaluator.evaluate(predictions_df))


def test_empty_training_set_raises(spark, empty_dir):
    with pytest.raises(ValueError, match="no films"):
        queries.predict_revenue(spark, empty_dir)


def get_tuning_scores(rows, select_best):
    assert sorted((row.trees, row.depth) for row in rows) == list(
        product([50, 100], [10, 15])
    )
    assert [row[3] for row in rows if row.chosen] == [
        select_best(row[3] for row in rows)
    ]
    return [row[3] for row in rows]


def test_all_revenue_tuning_candidates_beat_mean_baseline(spark, medium_dir):
    targets = [
        row[-1] for row in run_sql(medium_dir, box_office_sql.REVENUE_TRAINING_SET)[1]
    ]
    rows = queries.tune_revenue_forest(spark, medium_dir).collect()
    assert all(0 < score < np.std(targets) for score in get_tuning_scores(rows, min))
    assert {row.films for row in rows} == {len(targets)}


def test_all_profit_tuning_candidates_beat_majority_class_baseline(spark, medium_dir):
    labels = [
        row[-1] for row in run_sql(medium_dir, box_office_sql.PROFIT_TRAINING_SET)[1]
    ]
    rows = queries.tune_profit_forest(spark, medium_dir).collect()
    assert min(get_tuning_scores(rows, max)) > max(np.bincount(labels)) / len(labels)
    assert {row.films for row in rows} == {len(labels)}


def test_revenue_metrics_are_computed_on_holdout_set(spark, medium_dir):
    rows = queries.train_revenue_model(spark, medium_dir).toPandas()
    holdout = rows[rows.held_out]
    mse = ((holdout.log_revenue - holdout.prediction) ** 2).mean()
    assert len(rows) == len(run_sql(medium_dir, box_office_sql.REVENUE_TRAINING_SET)[1])
    assert np.allclose(rows.rmse, mse**0.5)
    assert np.allclose(rows.r2, 1 - mse / holdout.log_revenue.var(ddof=0))
    assert 0.14 <= rows.held_out.mean() <= 0.26 and rows.r2[0] > 0.2


def test_accuracy_and_f1_are_computed_on_holdout_set(spark, medium_dir):
    rows = queries.train_profit_model(spark, medium_dir).toPandas()
    y_true = rows.profitable[rows.held_out]
    y_pred = rows.prediction[rows.held_out]
    assert len(rows) == len(run_sql(medium_dir, box_office_sql.PROFIT_TRAINING_SET)[1])
    assert np.allclose(rows.accuracy, (y_true == y_pred).mean())
    class_counts = np.bincount(y_true)
    f1 = (
        2 * np.bincount(y_true[y_true == y_pred]) / (class_counts + np.bincount(y_pred))
    )
    assert np.allclose(rows.f1, np.average(f1, weights=class_counts))
    assert (
        0.14 <= rows.held_out.mean() <= 0.26
        and rows.accuracy[0] > class_counts.max() / class_counts.sum()
    )


def test_unknown_revenue_forecasts_correlate_with_budget(spark, medium_dir):
    rows = queries.forecast_unknown_revenue(spark, medium_dir).toPandas()
    assert rows.raw_revenue.rank().corr(rows.budget.rank()) > 0.3


def test_backtest_evaluates_predictions_before_and_after_forecast_rules(
    spark, medium_dir
):
    sql = """SELECT film_id, revenue, (revenue > budget)::INT,
            budget < 1e6 AND popularity < 5 OR budget > 1e8 AND popularity < 30
        FROM raw_movies WHERE budget > 0 AND revenue > 0 AND popularity + runtime IS NOT NULL"""
    expected = sorted(run_sql(medium_dir, sql)[1])
    rows = (
        queries.backtest_served_forecasts(spark, medium_dir)
        .orderBy("film_id")
        .toPandas()
    )
    assert list(zip(rows.film_id, rows.revenue, rows.profitable)) == [
        row[:3] for row in expected
    ]
    assert (
        rows.served_profit == np.where([row[3] for row in expected], 0, rows.raw_profit)
    ).all()
    assert (
        rows.served_revenue != rows.raw_revenue
    ).any() and 0.14 <= rows.held_out.mean() <= 0.26

    holdout = rows[rows.held_out]
    for variant in ("raw", "served"):
        log_errors = np.log(holdout[f"{variant}_revenue"] / holdout.revenue)
        assert np.allclose(rows[f"{variant}_rmse"], (log_errors**2).mean() ** 0.5)
        is_correct = holdout[f"{variant}_profit"] == holdout.profitable
        assert np.allclose(rows[f"{variant}_accuracy"], is_correct.mean())
    assert (
        rows.raw_rmse[0] < np.log(holdout.revenue).std() and rows.raw_accuracy[0] > 0.6
    )


def test_both_models_train_on_small_edge_case_dataset(spark, odd_dir):
    rows = sorted(queries.train_box_office_models(spark, odd_dir).collect())
    assert [row[:3] for row in rows] == [
        ("model_b", "随机森林票房预测", 5),
        ("model_c", "随机森林成败分类", 8),
    ]
    assert rows[0].accuracy is None and rows[1].rmse is None and rows[0].seconds > 0


def get_valid_predictions(spark, data_dir, query):
    features_df = queries.scoring_features(spark, data_dir).drop("valid")
    predictions_df = query(spark, data_dir)
    rows = predictions_df.join(features_df, "request_id", "full").toPandas()
    assert rows.request_id.is_unique and (rows.valid == rows.budget.notna()).all()
    for column in predictions_df.columns[2:]:
        assert (rows[column].notna() == rows.valid).all()
    return rows[rows.valid]


def test_revenue_forecasts_correlate_with_budget_and_respect_rules(spark, medium_dir):
    rows = get_valid_predictions(spark, medium_dir, queries.predict_revenue)
    assert rows.raw_revenue.rank().corr(rows.budget.rank()) > 0.5
    assert (
        rows.raw_revenue.min() > 100_000 and (rows.revenue >= 0.5 * rows.budget).all()
    )
    assert list(rows.revenue_text) == [f"{revenue:,.2f}" for revenue in rows.revenue]


def test_profit_verdicts_correlate_with_popularity_unless_loss_is_forced(
    spark, medium_dir
):
    rows = get_valid_predictions(spark, medium_dir, queries.predict_profit)
    assert rows.prediction.corr(rows.popularity) > 0.1
    is_profit = (rows.prediction == 1) & ~rows.forced_loss.astype(bool)
    assert (rows.verdict == np.where(is_profit, "盈利 (Profit)", "亏损 (Loss)")).all()


def test_forecasts_only_films_without_reported_revenue(spark, odd_dir):
    (estimate,) = queries.forecast_unknown_revenue(spark, odd_dir).collect()
    assert estimate.film_id == 8 and 2.5e6 <= estimate.raw_revenue <= 9e8
    assert estimate.revenue == max(estimate.raw_revenue, 0.5 * estimate.budget)
