"""Model evaluation metrics: ROC curve, AUC, Gini, threshold metrics and RMSE.

``positive`` is a boolean condition; rows where it is null count as negative. Rows with a null or NaN score
are excluded. Results are grouped by ``by``, and null keys form their own group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.expressions import (
    ColumnOrName,
    ColumnNames,
    to_column,
    array_literal,
    names,
    quote_identifier,
    create_literal_df,
)
from riskframe.functions.missing import nan_to_null
from riskframe.operators.series import SeriesWindow
from riskframe.operators.skew import count_at_most, task_group
from riskframe.workspace import materialize

_CLASS_COUNT_EXPRS = (
    "coalesce(sum(positives), 0) AS n_positive",
    "coalesce(sum(negatives), 0) AS n_negative",
)
_AUC_EXPR = "try_divide(sum(positives * (negatives_so_far - negatives / 2)), double(sum(positives)) * sum(negatives)) AS auc"


def _select_scores_and_labels(
    df: DataFrame, positive: Column, score: ColumnOrName, by: Sequence[str]
) -> DataFrame:
    return df.select(
        *map(quote_identifier, by),
        nan_to_null(to_column(score).cast("double")).alias("score"),
        F.coalesce(positive, F.lit(False)).alias("is_positive"),
    ).filter("score IS NOT NULL")


def _count_classes(scored_df: DataFrame, *group_cols: str | Column) -> DataFrame:
    return scored_df.groupBy(*group_cols).agg(
        F.expr("count_if(is_positive) AS positives"),
        F.expr("count_if(NOT is_positive) AS negatives"),
    )


def _count_classes_by_score(
    df: DataFrame, positive: Column, score: ColumnOrName, by: Sequence[str]
) -> DataFrame:
    """Count each class per distinct score. Ties are combined map-side, so ranking sorts only the aggregated rows."""
    return materialize(
        _count_classes(
            _select_scores_and_labels(df, positive, score, by),
            *map(quote_identifier, by),
            "score",
        ),
        "scores",
    )


def auc(
    df: DataFrame, positive: Column, score: ColumnOrName, by: ColumnNames = ()
) -> DataFrame:
    """Return ``n_positive``, ``n_negative``, ``mean_score`` and the exact ``auc`` and ``gini``. Ties count as 0.5.

    ``auc`` and ``gini`` are null if either class is empty.
    """
    by = names(by)
    score_window = SeriesWindow(
        _count_classes_by_score(df, positive, score, by), by, "score", null_is_key=True
    )
    mean_score = "sum(score * (positives + negatives)) / sum(positives + negatives) AS mean_score"
    return (
        score_window.running_sums({"negatives_so_far": F.col("negatives")})
        .groupBy(*map(quote_identifier, by))
        .agg(*map(F.expr, [*_CLASS_COUNT_EXPRS, mean_score, _AUC_EXPR]))
        .withColumn("gini", F.expr("2 * auc - 1"))
    )


def approx_auc(
    df: DataFrame,
    positive: Column,
    score: ColumnOrName,
    by: ColumnNames = (),
    max_error: float = 0.002,
) -> DataFrame:
    """Return exact class counts and an ``auc`` estimate within ``max_error``, using single-pass quantile sketches.

    Each task group summarizes its rows of each class as ``m`` equally weighted quantiles. The CDF error is at most
    ``1 / 2m`` plus the sketch's rank error, and the AUC error is at most the sum of both classes' CDF errors.
    """
    by = names(by)
    keys = [*map(quote_identifier, by)]
    n_quantiles = math.ceil(2 / max_error)
    accuracy = math.ceil(10 / max_error)
    probabilities = array_literal(
        [(i + 0.5) / n_quantiles for i in range(n_quantiles)], "array<double>"
    )
    quantiles_df = (
        _select_scores_and_labels(df, positive, score, by)
        .withColumn("task_group", task_group())
        .groupBy(*keys, "is_positive", "task_group")
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx("score", probabilities, accuracy).alias("points"),
        )
    )
    weighted_scores_df = (
        quantiles_df.selectExpr(
            *keys, "is_positive", "n_rows", "explode(points) AS score"
        )
        .groupBy(*keys, "score")
        .agg(
            F.expr("sum(if(is_positive, n_rows, 0)) AS positives"),
            F.expr("sum(if(is_positive, 0, n_rows)) AS negatives"),
        )
    )
    # Each row is now counted once per quantile. The class counts need rescaling, but the AUC is unaffected.
    class_count_exprs = [
        f"coalesce(sum({name}s), 0) div {n_quantiles} AS n_{name}"
        for name in ("positive", "negative")
    ]
    return (
        SeriesWindow(weighted_scores_df, by, "score", null_is_key=True, short=True)
        .running_sums({"negatives_so_far": F.col("negatives")})
        .groupBy(*keys)
        .agg(*map(F.expr, [*class_count_exprs, _AUC_EXPR]))
        .withColumn("gini", F.expr("2 * auc - 1"))
    )


def roc_curve(
    df: DataFrame, positive: Column, score: ColumnOrName, by: ColumnNames = ()
) -> DataFrame:
    """Return the ROC curve: the origin as ``point_no`` 0, then one point per distinct score in descending order.

    Each point counts the rows of each class at or above its score. A rate is null if its class is empty.
    """
    by = names(by)
    keys = [*map(quote_identifier, by)]
    counts = _count_classes_by_score(df, positive, score, by)
    points_df = SeriesWindow(
        counts.withColumn("descending", -F.col("score")),
        by,
        "descending",
        null_is_key=True,
    ).running_sums(
        {
            "point_no": F.lit(1),
            "n_true_positive": F.col("positives"),
            "n_false_positive": F.col("negatives"),
        },
        totals={"n_positive": F.col("positives"), "n_negative": F.col("negatives")},
    )
    origin_df = counts.groupBy(*keys).agg(*map(F.expr, _CLASS_COUNT_EXPRS))
    origin_df = origin_df.selectExpr(
        "*", "0L AS point_no", "0L AS n_true_positive", "0L AS n_false_positive"
    )
    return origin_df.unionByName(points_df, allowMissingColumns=True).selectExpr(
        *keys,
        "point_no",
        "score",
        "n_true_positive",
        "n_false_positive",
        "try_divide(n_true_positive, n_positive) AS tpr",
        "try_divide(n_false_positive, n_negative) AS fpr",
    )


def evenly_spaced_cutoffs(step: float) -> list[float]:
    """Return the cutoffs 0, step, 2 * step, ... below 1, without accumulating floating-point error."""
    if not 0 < step <= 1:
        raise ValueError("step must be above 0 and at most 1")
    return [
        cutoff
        for i in range(math.ceil(1 / step))
        if (cutoff := round(i * step, 10)) < 1
    ]


def threshold_metrics(
    df: DataFrame, positive: Column, score: ColumnOrName, cutoffs: Sequence[float]
) -> DataFrame:
    """For each cutoff in ascending order, return the row count at or above it, recall, accuracy and precision.

    A metric with a zero denominator is 0. Each row is bucketed once, under the highest cutoff it meets, so
    the work does not grow with the number of cutoffs.
    """
    cutoffs = sorted({float(cutoff) for cutoff in cutoffs})
    cutoff_array = array_literal(cutoffs, "array<double>")
    bucket_index = count_at_most(cutoff_array, len(cutoffs), F.col("score")) - 1
    bucket_counts = _count_classes(
        _select_scores_and_labels(df, positive, score, ()),
        bucket_index.alias("step_no"),
    )
    zero_counts = create_literal_df(
        df.sparkSession,
        [(i, 0, 0) for i in range(len(cutoffs))],
        bucket_counts.schema.simpleString(),
    )
    buckets_df = (
        bucket_counts.union(zero_counts)
        .groupBy("step_no")
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
        .withColumn("descending", -F.col("step_no"))
    )
    confusion_df = SeriesWindow(buckets_df, (), "descending", short=True).running_sums(
        {"hits": F.col("positives"), "false_alarms": F.col("negatives")},
        totals={"n_positive": F.col("positives"), "n_negative": F.col("negatives")},
    )
    return confusion_df.filter("step_no >= 0").select(
        "step_no",
        F.get(cutoff_array, "step_no").alias("cutoff"),
        F.expr("hits + false_alarms AS n_predicted"),
        F.expr("coalesce(try_divide(hits, n_positive), 0) AS recall_score"),
        F.expr(
            "coalesce(try_divide(hits + n_negative - false_alarms, n_positive + n_negative), 0) AS accuracy_score"
        ),
        F.expr("coalesce(try_divide(hits, hits + false_alarms), 0) AS precision_score"),
    )


def rmse(
    df: DataFrame, outcome: ColumnOrName, forecast: ColumnOrName, by: ColumnNames = ()
) -> DataFrame:
    """Return ``n_rows`` and the root mean squared error ``rmse`` over rows with both an outcome and a forecast."""
    keys = [*map(quote_identifier, names(by))]
    error = nan_to_null(to_column(forecast).cast("double")) - nan_to_null(
        to_column(outcome).cast("double")
    )
    errors_df = df.select(*keys, error.alias("__error")).filter("__error IS NOT NULL")
    return errors_df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), F.expr("sqrt(avg(__error * __error)) AS rmse")
    )
