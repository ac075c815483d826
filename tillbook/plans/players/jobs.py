"""Player valuation jobs for the ``players`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tillbook.operators.learning import ModelStore
from tillbook.plans.players import market, valuation
from tillbook.sources.reports import ReportFolder, format_value
from tillbook.sources.tables import read_table

REPORTED_FEATURES = 12


def _load_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "players")


def _load_or_train_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    params: valuation.BoostingParams = valuation.BoostingParams(),
) -> valuation.Valuation:
    """Load the model saved by ``train_model``, or train a new one if ``model_dir`` is None."""
    if model_dir is None:
        return valuation.train(_load_players(spark, data_dir), params)
    return valuation.Valuation.load(ModelStore(spark, model_dir))


def league_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, mean and five-number summary of market value per league."""
    return market.league_summary(_load_players(spark, data_dir))


def age_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quadratic regression of market value on age."""
    return market.age_trend(_load_players(spark, data_dir))


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of market values, with their mean and median."""
    return market.value_histogram(_load_players(spark, data_dir))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded and derived model features for each player."""
    features_df = valuation.with_features(_load_players(spark, data_dir))
    return features_df.select(
        "player_id", *valuation.CODE_COLUMNS.values(), *valuation.DERIVED_FEATURES
    )


def train_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    params: valuation.BoostingParams = valuation.BoostingParams(),
) -> DataFrame:
    """Train the valuation model, save it to a new directory for use by other jobs, and return its test metrics."""
    model = valuation.train(_load_players(spark, data_dir), params)
    model.save(ModelStore(spark, model_dir))
    return model.held_out_metrics()


def price_players(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Predict every player's market value with a saved model, including players not seen during training."""
    predictions = _load_or_train_model(spark, data_dir, model_dir).price(
        _load_players(spark, data_dir)
    )
    return predictions.select(
        "player_id", valuation.LABEL, "predicted_value_m", "value_gap_m"
    )


def value_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the predicted value for every player, including those with no market value."""
    scored_df = _load_or_train_model(spark, data_dir, model_dir).scored
    return scored_df.select(
        "player_id", "split", valuation.LABEL, "predicted_value_m", "value_gap_m"
    )


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the valuation model with 5-fold cross-validation."""
    return valuation.cross_validate(_load_players(spark, data_dir))


def feature_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the valuation model's feature importances."""
    return _load_or_train_model(spark, data_dir, model_dir).importances()


def position_summary(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare mean predicted and actual market values by playing position."""
    return valuation.position_summary(
        _load_or_train_model(spark, data_dir, model_dir).scored
    )


def valuation_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: valuation.BoostingParams = valuation.BoostingParams(),
    model_dir: str | None = None,
) -> DataFrame:
    """Load or train the model, evaluate it and write the report; return the most under- and overvalued players."""
    players = _load_players(spark, data_dir)
    model = _load_or_train_model(spark, data_dir, model_dir, params)
    mispriced_df = valuation.find_mispriced_players(model.scored)
    report = ReportFolder(spark, "players", out_dir)
    report.write_tables(
        valuations=model.scored,
        undervalued=mispriced_df.filter("side = 'undervalued'"),
        overvalued=mispriced_df.filter("side = 'overvalued'"),
        position_summary=valuation.position_summary(model.scored).orderBy(
            desc("avg_actual"), "position"
        ),
        league_summary=market.league_summary(players).orderBy(
            desc("avg_value"), "league"
        ),
        feature_importance=model.importances().filter(col("rank") <= REPORTED_FEATURES),
    )

    test_metrics = model.held_out_metrics().first()
    undervalued_count = model.scored.filter(
        col("value_gap_m") > valuation.MISPRICING_THRESHOLD
    ).count()
    report.write_findings(
        "Player values",
        [
            f"Held-out players: {test_metrics.test_rows:,}",
            f"R-squared: {format_value(test_metrics.r2, '.3f')}",
            f"Mean absolute error: {format_value(test_metrics.mae, '.2f', ' million')}",
            f"Undervalued players: {undervalued_count:,}",
        ],
    )
    return mispriced_df.withColumn("test_r2", lit(test_metrics.r2).cast("double"))
