"""Utilities for Spark ML tree models: categorical encoding, deterministic splits, training and persistence."""

import json
import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, struct, when, xxhash64

from tillbook.functions.windows import position
from tillbook.operators.joins import lookup
from tillbook.operators.ordering import with_row_number
from tillbook.operators.summaries import stack_variants
from tillbook.sources.filesystem import FileSystem
from tillbook.sources.workspace import materialize, get_shared_dir

SEED = 42


def code_table(rows: DataFrame, columns: Collection[str]) -> DataFrame:
    """Map each distinct ``label`` of each string column to a zero-based ``code``, in code-point order.

    Unlike ``StringIndexer``, this never collects a column's values on a single node.
    """
    labels = rows.unpivot([], list(columns), "column", "label").dropna().distinct()
    numbered = with_row_number(labels, ["label"], "place", by=["column"])
    return materialize(numbered.selectExpr("column", "label", "int(place - 1) AS code"))


def with_category_codes(
    rows: DataFrame, code_columns: Mapping[str, str], codes: DataFrame | None = None
) -> DataFrame:
    """Label-encode string columns; ``code_columns`` maps each input column to its output column.

    ``codes`` is an existing ``code_table``; by default one is built from ``rows``. Nulls and unseen labels get null.
    """
    codes = code_table(rows, code_columns) if codes is None else codes
    for column, code_column in code_columns.items():
        rows = lookup(
            rows,
            codes.filter(col("column") == column)
            .drop("column")
            .toDF(column, code_column),
            [column],
            "left",
        )
    return rows


def _seeded_hash(key: str, seed: int) -> Column:
    return xxhash64(lit(seed), key)


def random_split(key: str, test_share: float = 0.2, seed: int = SEED) -> Column:
    """Return 'test' for about ``test_share`` of the keys and 'train' for the rest.

    Unlike with ``randomSplit``, a row's split depends only on its key, not on partitioning or on other rows.
    """
    return when(
        _seeded_hash(key, seed) / 2.0**64 + 0.5 < test_share, "test"
    ).otherwise("train")


def with_stratified_split(
    rows: DataFrame, key: str, label: str, test_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add ``split``: 'test' for a reproducible random ``test_share`` of each label's rows, to the nearest row.

    Keys must be unique. Only the keys are sorted to find each label's test cutoff, not the full rows.
    """
    # Struct equality is null-safe, so a null label forms its own stratum.
    hashed = rows.withColumns(
        {"_stratum": struct(label), "_draw": struct(_seeded_hash(key, seed), key)}
    )
    numbered = with_row_number(
        hashed.select("_stratum", "_draw"), ["_draw"], "place", by=["_stratum"]
    )
    is_cutoff = col("place") == F.round(col("place_total") * test_share)
    cutoffs = materialize(
        numbered.filter(is_cutoff).selectExpr("_stratum", "_draw AS _last_test")
    )
    split = when(col("_draw") <= col("_last_test"), "test").otherwise("train")
    split_df = lookup(hashed, cutoffs, ["_stratum"], "left").withColumn("split", split)
    return split_df.drop("_stratum", "_draw", "_last_test")


def _feature_vector(fill_values: Mapping[str, float]) -> Column:
    values = ", ".join(
        f"coalesce(double(`{feature}`), {fill_value!r}D)"
        for feature, fill_value in fill_values.items()
    )
    return array_to_vector(expr(f"array({values})")).alias("features")


@dataclass(frozen=True)
class TreeEnsembleModel:
    """A fitted tree ensemble with its ordered features and their null imputation values."""

    model: Model
    fills: Mapping[str, float]
    training_rows: int

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the model's output columns to ``rows``, which must contain the feature columns."""
        return self.model.transform(rows.select("*", _feature_vector(self.fills))).drop(
            "features"
        )

    def importances(
        self, spark: SparkSession, code_columns: Mapping[str, str]
    ) -> DataFrame:
        """Return ranked impurity-based feature importances. Encoded features use their source column's name."""
        source_columns = {
            code_column: column for column, code_column in code_columns.items()
        }
        scores = zip(self.fills, self.model.featureImportances.toArray().tolist())
        rows = stack_variants(
            "feature",
            {
                source_columns.get(name, name): {"importance": lit(score)}
                for name, score in scores
            },
        )
        return (
            spark.range(0, 1, 1, 1)
            .select(rows)
            .withColumn("rank", position(desc("importance"), "feature"))
        )


class ModelStore:
    """Persists a fitted tree ensemble, the artifacts needed for scoring, and the rows scored at training time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._files = FileSystem(spark, path)
        self._description = f"{path}/model.json"

    def save(
        self, ensemble: TreeEnsembleModel, codes: DataFrame, scored: DataFrame
    ) -> None:
        """Save to a new directory. Metadata is written last, so a partial save is never read as a complete model."""
        ensemble.model.save(f"{self.path}/trees")
        codes.write.parquet(f"{self.path}/codes")
        scored.write.parquet(f"{self.path}/scored")
        self._files.publish_text(
            self._description,
            json.dumps({"fills": ensemble.fills, "rows": ensemble.training_rows}),
        )

    def trees(self, model_type: type[Model]) -> TreeEnsembleModel:
        metadata = json.loads(self._files.read_text(self._description))
        return TreeEnsembleModel(
            model_type.load(f"{self.path}/trees"), metadata["fills"], metadata["rows"]
        )

    def codes(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/codes")

    def scored(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/scored")


def _training_task_count(rows: int) -> int:
    """Return the training task count. Task count and size grow together, up to a million rows per task.

    Tree training makes one pass per level, in which every task sends histograms regardless of its row count.
    """
    return math.ceil(max(math.sqrt(rows) / 50, rows / 1_000_000))


def fit_trees(
    estimator: Estimator,
    train_df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
) -> TreeEnsembleModel:
    """Fit the estimator on all of ``train_df``, imputing null features with their training mean."""
    spark = train_df.sparkSession
    row_count, *means = train_df.agg(
        count("*"), *(expr(f"avg(double(`{feature}`))") for feature in features)
    ).first()
    if not row_count:
        raise ValueError(f"there are no rows to learn {label} from")
    fill_values = {
        feature: round(mean or 0.0, 6) for feature, mean in zip(features, means)
    }

    # Bagging samples by row position, so fixed partitioning and ordering make the model reproducible. This checkpoint,
    # and those that Spark ML writes to the same directory, limit recomputation after an executor is lost.
    get_shared_dir(spark)
    examples = (
        train_df.repartition(_training_task_count(row_count), key)
        .sortWithinPartitions(key)
        .select(_feature_vector(fill_values), col(label).cast("double").alias("label"))
        .checkpoint()
    )
    # Copying drops the training summary, which would otherwise serialize the whole session into every scoring task.
    return TreeEnsembleModel(estimator.fit(examples).copy(), fill_values, row_count)
