"""Churn analysis over ``subscribers`` and ``shop_orders``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillbook.functions.dates import DEFAULT_AS_OF
from tillbook.operators.learning import ModelStore
from tillbook.plans.churn import inactivity, model, profile
from tillbook.sources.reports import ReportFolder, format_value
from tillbook.sources.tables import read_table, read_tables
from tillbook.sources.workspace import (
    materialize_all,
    resolve_output_dir,
    generate_run_path,
)


def _load_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


def _load_or_train_model(
    spark: SparkSession, data_dir: str, as_of: date, model_dir: str | None
) -> model.ChurnModel:
    """Load the model that ``train_model`` saved in ``model_dir``, or train a new one if ``model_dir`` is None."""
    if model_dir is None:
        return model.train(_load_subscribers(spark, data_dir), as_of)
    return model.ChurnModel.load(ModelStore(spark, model_dir))


def flags(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Return each customer's order history, tenure and churn flag (more than 90 days since the last order)."""
    return inactivity.flag_churned_customers(
        *read_tables(spark, data_dir, "shop_orders", "subscribers"), as_of
    )


def by_segment(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute inactivity churn and mean customer lifetime value by plan and region."""
    return inactivity.churn_by_segment(flags(spark, data_dir, as_of))


def by_tenure(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute inactivity churn by tenure bucket."""
    return inactivity.by_tenure(flags(spark, data_dir, as_of))


def monthly_trend(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute inactivity churn by month of last order."""
    return inactivity.monthly_trend(flags(spark, data_dir, as_of))


def rule_risk_list(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the retention team's call list: medium- and high-risk customers according to the five risk rules."""
    return inactivity.rank_at_risk_customers(
        *read_tables(spark, data_dir, "shop_orders", "subscribers"), as_of
    )


def rates_by_factor(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the cancellation rate overall and by plan, region, late payments and tenure."""
    return profile.rates_by_factor(_load_subscribers(spark, data_dir), as_of)


def findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cancellations overall, for the Basic and Premium plans, and for the highest-churn region."""
    return profile.findings(rates_by_factor(spark, data_dir))


def support_call_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of support calls for churned and retained subscribers."""
    return profile.support_call_distribution(_load_subscribers(spark, data_dir))


def charges_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of monthly charges for churned and retained subscribers."""
    return profile.charges_histogram(_load_subscribers(spark, data_dir))


def train_model(
    spark: SparkSession, data_dir: str, model_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Train the classifier, save it to a new directory for other jobs to use, and return its evaluation metrics."""
    churn_model = model.train(_load_subscribers(spark, data_dir), as_of)
    churn_model.save(ModelStore(spark, model_dir))
    return churn_model.evaluation()


def score_subscribers(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Score subscribers with a saved model, then write and return their churn probabilities. Labels are not read."""
    path = generate_run_path(resolve_output_dir(spark, "churn_scores", out_dir))
    return model.write_scores(
        model_dir, _load_subscribers(spark, data_dir).drop("churned"), as_of, path
    )


def model_scores(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each subscriber's churn probability and train/test split assignment."""
    scored = _load_or_train_model(spark, data_dir, as_of, model_dir).scored
    return scored.select("customer_id", "label", "split", "churn_prob", "prediction")


def model_evaluation(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate the classifier on the test set."""
    return _load_or_train_model(spark, data_dir, as_of, model_dir).evaluation()


def model_roc(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the classifier's ROC curve on the test set."""
    return _load_or_train_model(spark, data_dir, as_of, model_dir).roc()


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the classifier's feature importances."""
    return _load_or_train_model(spark, data_dir, as_of, model_dir).importances()


def analysis_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Write the churn profile and model evaluation report; return the top 10% of subscribers by churn probability."""
    churn_model = _load_or_train_model(spark, data_dir, as_of, model_dir)
    evaluation, rates = materialize_all(
        churn_model.evaluation(), rates_by_factor(spark, data_dir, as_of)
    )
    report = ReportFolder(spark, "churn", out_dir)
    high_risk = churn_model.riskiest()
    report.write_tables(
        churn_rates=rates.orderBy("driver", "label"),
        class_report=evaluation.drop("predicted_0", "predicted_1"),
        confusion_matrix=evaluation.select("class", "predicted_0", "predicted_1"),
        roc_points=churn_model.roc().orderBy("point"),
        feature_importance=churn_model.importances(),
        high_risk_customers=high_risk.orderBy(desc("churn_prob"), "customer_id"),
    )

    summary = profile.findings(rates).first()
    report.write_findings(
        "Churn",
        [
            f"Subscribers: {summary.total_customers:,}",
            f"Cancelled: {summary.churned:,} ({format_value(summary.churn_rate_pct, '.1f', '%')})",
            f"Basic plan: {format_value(summary.basic_rate_pct, '.1f', '%')}",
            f"Premium plan: {format_value(summary.premium_rate_pct, '.1f', '%')}",
            f"Riskiest region: {format_value(summary.riskiest_region)} ({format_value(summary.riskiest_region_rate_pct, '.1f', '%')})",
            f"Held-out AUC: {format_value(evaluation.first().auc, '.3f')}",
            f"Listed as high risk: {high_risk.count():,}",
        ],
    )
    return high_risk
