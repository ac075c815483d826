"""A random forest that predicts which subscribers cancel."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get

from tillbook.functions.arithmetic import flag, zero_if_null
from tillbook.functions.dates import DEFAULT_AS_OF
from tillbook.operators.distribution import exact_quantile
from tillbook.operators.evaluation import (
    area_under_roc,
    classification_report,
    roc_curve,
    threshold_counts,
)
from tillbook.operators.learning import (
    SEED,
    TreeEnsembleModel,
    ModelStore,
    code_table,
    fit_trees,
    with_category_codes,
    with_stratified_split,
)
from tillbook.plans.churn.inactivity import tenure_months
from tillbook.plans.churn.profile import cancelled
from tillbook.session import run_concurrently
from tillbook.sources.workspace import materialize

CODE_COLUMNS = {"plan": "plan_code", "region": "region_code", "channel": "channel_code"}
FEATURES = (
    *CODE_COLUMNS.values(),
    "tenure_months",
    "monthly_charges",
    "num_products",
    "support_calls",
    "late_payments",
    "avg_session_days",
    "complaints_6m",
)


@dataclass(frozen=True)
class ChurnModel:
    """A fitted random forest with its category codes and scored subscribers.

    ``scored`` holds every subscriber with ``label``, ``split``, ``churn_prob`` and ``prediction``.
    """

    forest: TreeEnsembleModel
    codes: DataFrame
    scored: DataFrame

    @classmethod
    def load(cls, store: ModelStore) -> "ChurnModel":
        return cls(
            store.trees(RandomForestClassificationModel), store.codes(), store.scored()
        )

    def save(self, store: ModelStore) -> None:
        store.save(self.forest, self.codes, self.scored)

    def score(self, subscribers: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
        """Return ``churn_prob`` and ``prediction`` for labelled or unlabelled subscribers, without refitting.

        Null features and unseen categories are imputed with the training mean, so each row is scored independently.
        """
        encoded = with_category_codes(
            subscribers.withColumn("tenure_months", tenure_months(as_of)),
            CODE_COLUMNS,
            self.codes,
        )
        return _with_predictions(self.forest, encoded).select(
            "customer_id", "churn_prob", "prediction"
        )

    @cached_property
    def _thresholds(self) -> DataFrame:
        return threshold_counts(self._held_out(), "label", "churn_prob")

    def _held_out(self) -> DataFrame:
        return self.scored.filter("split = 'test'")

    def evaluation(self) -> DataFrame:
        """Return the classification report for the test set, with the AUC repeated in both rows."""
        auc = area_under_roc(self._thresholds)
        return classification_report(
            self._held_out(), "label", "prediction"
        ).withColumn("auc", auc.scalar())

    def roc(self) -> DataFrame:
        """Return the ROC curve for the test set."""
        return roc_curve(self._thresholds)

    def importances(self) -> DataFrame:
        return self.forest.importances(self.scored.sparkSession, CODE_COLUMNS)

    def riskiest(self, quantile: float = 0.9) -> DataFrame:
        """Return subscribers whose churn probability is at or above the given quantile, including ties."""
        threshold = exact_quantile(self.scored, "churn_prob", quantile)
        return self.scored.filter(col("churn_prob") >= threshold).select(
            "customer_id",
            "plan",
            "tenure_months",
            "support_calls",
            "late_payments",
            "churn_prob",
        )


def train(
    subscribers: DataFrame,
    as_of: date = DEFAULT_AS_OF,
    trees: int = 100,
    max_depth: int = 6,
    seed: int = SEED,
) -> ChurnModel:
    """Train a random forest on an 80% split stratified by churn label, then score all subscribers."""
    labelled = subscribers.withColumns(
        {"label": flag(cancelled()), "tenure_months": tenure_months(as_of)}
    )
    assign_split = partial(
        with_stratified_split, labelled, "customer_id", "label", seed=seed
    )
    split_df, codes = run_concurrently(
        subscribers.sparkSession,
        [assign_split, partial(code_table, subscribers, CODE_COLUMNS)],
    )
    encoded = with_category_codes(split_df, CODE_COLUMNS, codes)
    estimator = RandomForestClassifier(numTrees=trees, maxDepth=max_depth, seed=seed)
    forest = fit_trees(
        estimator, encoded.filter("split = 'train'"), "customer_id", FEATURES, "label"
    )
    return ChurnModel(forest, codes, materialize(_with_predictions(forest, encoded)))


def write_scores(
    model_dir: str, subscribers: DataFrame, as_of: date, path: str
) -> DataFrame:
    """Score subscribers with the model saved in ``model_dir``, write the scores to a new directory and return them."""
    spark = subscribers.sparkSession
    scores = ChurnModel.load(ModelStore(spark, model_dir)).score(subscribers, as_of)
    scores.write.parquet(path)
    return spark.read.schema(scores.schema).parquet(path)


def _with_predictions(forest: TreeEnsembleModel, encoded: DataFrame) -> DataFrame:
    # If the training data had no churned subscribers, the probability vector has no entry for class 1.
    probability = zero_if_null(get(vector_to_array(col("probability")), 1))
    scored = forest.predict(encoded).select(
        *encoded.columns, probability.alias("churn_prob")
    )
    return scored.withColumn("prediction", flag(col("churn_prob") > 0.5))
