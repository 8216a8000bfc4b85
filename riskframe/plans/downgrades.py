"""Predict which customers in good standing will have their credit rating downgraded next month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe import storage
from riskframe.functions.numbers import flag
from riskframe.functions.periods import shift_period
from riskframe.functions.scales import ordinal_encode
from riskframe.models import boosting
from riskframe.models.boosting import BoostingSettings
from riskframe.models.features import FeatureSpace
from riskframe.operators import metrics
from riskframe.operators.encoders import encode_categories, fit_category_encoding
from riskframe.operators.splits import holdout_flag
from riskframe.operators.windows import lag_column_names, with_lags, rolling
from riskframe.plans.credit import deduplicate_reports
from riskframe.plans.customers import CREDIT_RATINGS
from riskframe.workspace import materialize, store

GOOD_STANDING = "OK"
CUTOFF_STEP = 0.05
DEFAULT_BOOSTING_SETTINGS = BoostingSettings(
    learning_rate=0.02, round_limit=100, patience=40, max_depth=3
)

_EXAMPLE_KEY = ("id_unico", "periodo")
_BASE_FEATURES = ("saldo_sbs", "linea_tcmax", "ingreso", "num_ent_sbs")
_RATING_LAG_DEPTH = 3
_ROLLING_MEAN_FEATURES = {
    months: {f"{name}_mean_{months}": name for name in (*_BASE_FEATURES, "rating")}
    for months in (3, 12)
}
_RATIO_FEATURES = {
    "debt_to_income": ("saldo_sbs", "ingreso_mean_3"),
    "debt_to_limit": ("saldo_sbs", "linea_tcmax_mean_3"),
    "debt_to_usual": ("saldo_sbs", "saldo_sbs_mean_12"),
}
_ENCODED_FEATURES = {"entidad_princ_code": "entidad_princ"}
FEATURES = (
    *_BASE_FEATURES,
    *[name for mean_cols in _ROLLING_MEAN_FEATURES.values() for name in mean_cols],
    *_RATIO_FEATURES,
    *lag_column_names("rating", _RATING_LAG_DEPTH),
    *_ENCODED_FEATURES,
)


def build_labeled_examples(reports_df: DataFrame) -> DataFrame:
    """Build features and the ``downgraded`` label for months in good standing with a rating in the next calendar month.

    Only the label uses future data. All features come from the example's own month or earlier.
    """
    monthly_df = deduplicate_reports(reports_df).withColumn(
        "rating", ordinal_encode("cal_gral", CREDIT_RATINGS)
    )
    monthly_df = with_lags(
        monthly_df, "rating", *_EXAMPLE_KEY, _RATING_LAG_DEPTH, short=True
    )
    for window_size, mean_cols in _ROLLING_MEAN_FEATURES.items():
        monthly_df = rolling(
            monthly_df,
            "mean",
            mean_cols,
            *_EXAMPLE_KEY,
            window_size,
            min_periods=1,
            short=True,
        )
    next_report = F.lead(F.struct("periodo", "rating")).over(
        Window.partitionBy("id_unico").orderBy("periodo")
    )
    return (
        monthly_df.withColumns(
            {"next": next_report}
            | {
                name: F.try_divide(*operands)
                for name, operands in _RATIO_FEATURES.items()
            }
        )
        .filter(
            (F.col("cal_gral") == GOOD_STANDING)
            & (F.col("next.periodo") == shift_period("periodo", 1))
        )
        .filter("next.rating IS NOT NULL")
        .withColumn("downgraded", flag(F.col("next.rating") < F.col("rating")))
        .drop("next")
    )


def fit_and_evaluate(
    reports_df: DataFrame,
    train_end_period: int,
    output_dir: str,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> DataFrame:
    """Train on examples through ``train_end_period`` and return later ones with their predicted probability ``prob``.

    Writes the model, category encoding, predictions, AUC and Gini, and per-threshold metrics to ``output_dir``.
    The early stopping holdout comes from the training period, so no test data leaks into the model.
    """
    examples_df = materialize(build_labeled_examples(reports_df), "downgrade-cases")
    is_train = F.col("periodo") <= train_end_period
    categories_df = store(
        fit_category_encoding(examples_df.filter(is_train), _ENCODED_FEATURES.values()),
        storage.join(output_dir, "categories"),
    )
    encoded_df = encode_categories(
        examples_df, categories_df, _ENCODED_FEATURES, _EXAMPLE_KEY
    )

    features = FeatureSpace.from_categories(FEATURES, _ENCODED_FEATURES, categories_df)
    train_df = boosting.prepare_training_data(
        encoded_df.filter(is_train),
        features,
        _EXAMPLE_KEY,
        keep=[*_EXAMPLE_KEY, "downgraded"],
    )
    model = boosting.fit(
        train_df,
        features,
        "downgraded",
        "binary",
        holdout_flag(_EXAMPLE_KEY, seed=0),
        settings,
    ).model
    model.save(reports_df.sparkSession, storage.join(output_dir, "model.json"))

    predictions_df = encoded_df.filter(~is_train).select(
        *_EXAMPLE_KEY, "downgraded", model.prediction().alias("prob")
    )
    predictions_df = store(predictions_df, storage.join(output_dir, "predictions"))
    is_positive = F.col("downgraded") == 1
    store(
        metrics.auc(predictions_df, is_positive, "prob"),
        storage.join(output_dir, "auc"),
    )
    threshold_metrics_df = metrics.threshold_metrics(
        predictions_df, is_positive, "prob", metrics.evenly_spaced_cutoffs(CUTOFF_STEP)
    )
    store(threshold_metrics_df, storage.join(output_dir, "cutoffs"))
    return predictions_df
