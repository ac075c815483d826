"""Exact model evaluation metrics. Spark ML's ROC downsamples to 1,000 bins; this uses every distinct score."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, expr, lit, var_pop

from tillbook.functions.arithmetic import zero_if_null, ratio
from tillbook.operators.ordering import running_totals
from tillbook.operators.summaries import stack_variants


def threshold_counts(
    predictions_df: DataFrame, label_col: str, score_col: str
) -> DataFrame:
    """Count positives and negatives per distinct score and cumulatively from the highest, as input to ROC and AUC."""
    is_positive = col(label_col) == 1
    counts_df = predictions_df.groupBy(col(score_col).alias("threshold")).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    )
    weights = {
        "point": lit(1),
        "true_positives": col("positives"),
        "false_positives": col("negatives"),
    }
    return running_totals(counts_df, [desc("threshold")], weights)


def roc_curve(counts_df: DataFrame) -> DataFrame:
    """Return one ROC point per ``threshold_counts`` row, numbered by descending threshold. Point 0 is the origin."""
    points_df = counts_df.select(
        "point",
        "threshold",
        "true_positives",
        "false_positives",
        ratio("true_positives", "true_positives_total").alias("tpr"),
        ratio("false_positives", "false_positives_total").alias("fpr"),
    )
    return points_df.union(
        counts_df.sparkSession.sql("SELECT 0L, NULL, 0L, 0L, 0D, 0D")
    )


def area_under_roc(counts_df: DataFrame) -> DataFrame:
    """Return one row with ``auc``: the probability that a positive ranks above a negative, counting ties as half."""
    positives_above = col("true_positives") - col("positives") / 2
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return counts_df.agg(
        ratio(F.sum(positives_above * col("negatives")), n_pairs).alias("auc")
    )


def classification_report(
    predictions_df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return confusion counts, precision, recall, F1 and accuracy for classes 0 and 1. Division by zero yields 0."""
    confusion_df = predictions_df.agg(
        count("*").alias("rows"),
        *(
            expr(f"count_if({label_col} = {a} AND {prediction_col} = {p}) AS n{a}{p}")
            for a in (0, 1)
            for p in (0, 1)
        ),
    )
    classes = {
        c: {
            "predicted_0": f"n{c}0",
            "predicted_1": f"n{c}1",
            "hits": f"n{c}{c}",
            "claimed": expr(f"n0{c} + n1{c}"),
        }
        for c in (0, 1)
    }
    support = col("predicted_0") + col("predicted_1")
    return confusion_df.select("*", stack_variants("class", classes)).select(
        "class",
        support.alias("support"),
        "predicted_0",
        "predicted_1",
        zero_if_null(ratio("hits", "claimed")).alias("precision"),
        zero_if_null(ratio("hits", support)).alias("recall"),
        zero_if_null(ratio(col("hits") * 2, support + col("claimed"))).alias("f1"),
        zero_if_null(ratio(expr("n00 + n11"), "rows")).alias("accuracy"),
    )


def regression_metrics(
    predictions_df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return one row with ``test_rows``, ``r2`` and the mean absolute error ``mae``."""
    actual = col(label_col).cast("double")
    error = col(prediction_col) - actual
    return predictions_df.agg(
        count("*").alias("test_rows"),
        (1 - ratio(avg(error * error), var_pop(actual))).alias("r2"),
        avg(F.abs(error)).alias("mae"),
    )
