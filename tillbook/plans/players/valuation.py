"""Gradient-boosted tree regression for predicting player market value from scouting data."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    desc,
    isnull,
    lit,
    stddev_pop,
    when,
)

from tillbook.functions.arithmetic import (
    HALF_EVEN,
    cast_money,
    at_least_one,
    flag,
    rounded_mean,
    rounded_ratio,
)
from tillbook.functions.windows import position, partition_window
from tillbook.operators.evaluation import regression_metrics
from tillbook.operators.learning import (
    SEED,
    TreeEnsembleModel,
    ModelStore,
    code_table,
    fit_trees,
    random_split,
    with_category_codes,
)
from tillbook.operators.ordering import with_ntile
from tillbook.operators.summaries import union_all
from tillbook.session import run_concurrently
from tillbook.sources.workspace import materialize

LABEL = "market_value_m"
PRIME_AGES = (23, 28)

# A player is mispriced when the predicted and market values differ by more than this amount, in millions.
MISPRICING_THRESHOLD = 3

CODE_COLUMNS = {
    "position": "pos_enc",
    "league": "league_enc",
    "nationality": "nat_enc",
    "preferred_foot": "foot_enc",
}
RAW_FEATURES = (
    "age",
    "appearances",
    "goals",
    "assists",
    "avg_rating",
    "pass_accuracy",
    "dribbles_per_90",
    "tackles_per_90",
    "contract_years_left",
    "international",
    "int_caps",
    "weeks_injured",
)
DERIVED_FEATURES = (
    "age_squared",
    "goal_contribution",
    "goals_per_90",
    "assists_per_90",
    "contribution_per_90",
    "prime_age",
)
FEATURES = (*RAW_FEATURES, *CODE_COLUMNS.values(), *DERIVED_FEATURES)


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for the valuation model."""

    trees: int = 300
    depth: int = 4
    learning_rate: float = 0.05
    subsample: float = 0.8
    seed: int = SEED

    def fit(self, train_df: DataFrame) -> TreeEnsembleModel:
        estimator = GBTRegressor(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.subsample,
            seed=self.seed,
        )
        return fit_trees(estimator, train_df, "player_id", FEATURES, LABEL)


def with_features(
    players: DataFrame, category_codes: DataFrame | None = None
) -> DataFrame:
    """Add label-encoded categories, age features and per-90 rates. Each appearance is treated as 90 minutes."""
    age = col("age").cast("bigint")
    matches = at_least_one("appearances")
    goal_rate = rounded_ratio("goals", matches, HALF_EVEN)
    assist_rate = rounded_ratio("assists", matches, HALF_EVEN)
    return with_category_codes(players, CODE_COLUMNS, category_codes).withColumns(
        {
            "age_squared": age * age,
            "goal_contribution": col("goals").cast("bigint") + col("assists"),
            "goals_per_90": goal_rate.cast("double"),
            "assists_per_90": assist_rate.cast("double"),
            "contribution_per_90": (goal_rate + assist_rate).cast("double"),
            "prime_age": flag(age.between(*PRIME_AGES)),
        }
    )


@dataclass(frozen=True)
class Valuation:
    """A fitted model, its category codes, and all players with ``split``, ``predicted_value_m`` and ``value_gap_m``."""

    trees: TreeEnsembleModel
    codes: DataFrame
    scored: DataFrame

    @classmethod
    def load(cls, store: ModelStore) -> "Valuation":
        return cls(store.trees(GBTRegressionModel), store.codes(), store.scored())

    def save(self, store: ModelStore) -> None:
        store.save(self.trees, self.codes, self.scored)

    def price(self, players: DataFrame) -> DataFrame:
        """Add ``predicted_value_m`` and ``value_gap_m`` to ``players``. Unseen categories are treated as unknown."""
        return _priced(self.trees, with_features(players, self.codes), players.columns)

    def held_out_metrics(self) -> DataFrame:
        return regression_metrics(
            self.scored.filter("split = 'test'"), LABEL, "predicted_value_m"
        )

    def importances(self) -> DataFrame:
        return self.trees.importances(self.scored.sparkSession, CODE_COLUMNS)


def train(players: DataFrame, params: BoostingParams = BoostingParams()) -> Valuation:
    """Train on about 80% of the labelled players, then score all players."""
    split = when(isnull(LABEL), "unlabelled").otherwise(
        random_split("player_id", seed=params.seed)
    )
    category_codes = code_table(players, CODE_COLUMNS)
    features_df = materialize(
        with_features(players, category_codes).withColumn("split", split)
    )
    model = params.fit(features_df.filter("split = 'train'"))
    return Valuation(
        model,
        category_codes,
        materialize(_priced(model, features_df, [*players.columns, "split"])),
    )


def _priced(
    model: TreeEnsembleModel, features_df: DataFrame, columns: list[str]
) -> DataFrame:
    predictions = model.predict(features_df).select(
        *columns, bround("prediction", 2).alias("predicted_value_m")
    )
    return predictions.withColumn(
        "value_gap_m", (cast_money("predicted_value_m") - col(LABEL)).cast("double")
    )


def cross_validate(
    players: DataFrame, params: BoostingParams = BoostingParams(), num_folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation on the labelled players, using ``num_folds`` contiguous folds ordered by id.

    Boosting runs many short sequential stages, so the folds are trained concurrently.
    """
    folds_df = materialize(
        with_ntile(
            with_features(players).dropna(subset=[LABEL]),
            ["player_id"],
            num_folds,
            "fold",
        )
    )

    def evaluate_fold(fold: int) -> DataFrame:
        is_validation = col("fold") == fold
        model = params.fit(folds_df.filter(~is_validation))
        metrics = regression_metrics(
            model.predict(folds_df.filter(is_validation)), LABEL, "prediction"
        )
        return metrics.selectExpr(
            f"{fold} AS fold", f"{model.training_rows}L AS train_rows", "*"
        )

    results = run_concurrently(
        players.sparkSession,
        [partial(evaluate_fold, fold) for fold in range(1, num_folds + 1)],
    )
    r2_stats = {
        "mean_r2": avg("r2").over(partition_window()),
        "std_r2": stddev_pop("r2").over(partition_window()),
    }
    return union_all(results).withColumns(r2_stats)


def find_mispriced_players(
    scored_df: DataFrame,
    threshold: float = MISPRICING_THRESHOLD,
    max_undervalued: int = 15,
    max_overvalued: int = 10,
) -> DataFrame:
    """Return the most undervalued and overvalued players, ranked by absolute value gap within each ``side``."""
    gap = col("value_gap_m")
    sort_cols = [desc(F.abs(gap)), "player_id"]
    detail_cols = [
        "name",
        "position",
        "league",
        "age",
        "goals",
        "assists",
        "avg_rating",
        LABEL,
        "predicted_value_m",
        gap,
    ]

    def get_top_n(side: str, condition: Column, limit: int) -> DataFrame:
        top_df = scored_df.filter(condition).orderBy(*sort_cols).limit(limit)
        return top_df.select(
            "player_id",
            lit(side).alias("side"),
            position(*sort_cols).alias("list_rank"),
            *detail_cols,
        )

    return get_top_n("undervalued", gap > threshold, max_undervalued).unionByName(
        get_top_n("overvalued", gap < -threshold, max_overvalued)
    )


def position_summary(scored_df: DataFrame) -> DataFrame:
    """Compute the mean actual value, predicted value, goals and rating of labelled players by position."""
    mean_cols = {
        "avg_actual": LABEL,
        "avg_predicted": "predicted_value_m",
        "avg_goals": "goals",
        "avg_rating": "avg_rating",
    }
    return (
        scored_df.dropna(subset=["position", LABEL])
        .groupBy("position")
        .agg(
            count("*").alias("players"),
            *(
                rounded_mean(cast_money(column), HALF_EVEN).cast("double").alias(name)
                for name, column in mean_cols.items()
            ),
        )
    )
