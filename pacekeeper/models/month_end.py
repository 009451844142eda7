"""Predict month-end delivery for the current month with models trained on closed months.

For every closed month, however old, features are computed as of the report date's day of the month
and labelled with the final outcome. The current month's later days are returned for evaluation
only, and never used for training or prediction.
"""

from datetime import date

from pyspark.ml import Pipeline, Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import join_dimension
from pacekeeper.cluster.scratch import materialized
from pacekeeper.functions.dates import Period, datekey_to_date, date_to_datekey
from pacekeeper.operators.campaigns import get_recorded_targets
from pacekeeper.operators.delivery import filter_countable_hits, filter_dated_hits

# Trailing window lengths for the daily rates, in days. Each is truncated to the month to date.
RATE_WINDOW_DAYS = {"month_rate": 31, "week_rate": 7, "latest_rate": 3}

# Light regularization keeps the fit stable when features are collinear, as they are early in a month.
REG_PARAM = 1e-4


def forecast_month_end(hits: DataFrame, report_date: date) -> DataFrame:
    """Forecast each delivering campaign's monthly ``predicted_sessions`` with linear regression.

    The model predicts the daily rate for the remaining days from the rates to date. The variance
    of a count is proportional to its size, so examples are weighted by the inverse count. Months in
    which the entire log has only one day come from placeholder dates, such as 1900-01-01, and have
    no trend to learn, so they are excluded. Without a closed month to train on, the month-to-date
    rate is extrapolated.
    """
    examples = materialized(
        _with_rates(_count_monthly_sessions(hits, report_date), report_date).filter(
            F.col("mtd_sessions") > 0
        )
    )
    closed, current = _split_closed_and_current(examples, report_date)
    remaining_sessions = F.col("actual_sessions") - F.col("mtd_sessions")
    spans_days = (F.min("earliest_day") < F.max("latest_day")).alias("spans_days")
    valid_months = materialized(
        closed.groupBy("month_key").agg(spans_days).filter("spans_days")
    )
    closed = join_dimension(closed, valid_months, "month_key", "left_semi")
    training = closed.filter(F.col("days_left") > 0).withColumns(
        {
            "label": remaining_sessions / F.col("days_left"),
            "weight": 1 / F.col("mtd_sessions"),
        }
    )
    if training.isEmpty():
        scored = current.withColumn("prediction", F.col("month_rate"))
    else:
        regression = LinearRegression(weightCol="weight", regParam=REG_PARAM)
        scored = (
            _build_pipeline(list(RATE_WINDOW_DAYS), regression)
            .fit(training)
            .transform(current)
        )
    predicted = F.col("mtd_sessions") + F.greatest("prediction", F.lit(0.0)) * F.col(
        "days_left"
    )
    return scored.select(
        "campaign",
        "mtd_sessions",
        predicted.alias("predicted_sessions"),
        "actual_sessions",
    )


def underdelivery_risk(
    monitor_history: DataFrame, hits: DataFrame, report_date: date
) -> DataFrame:
    """Estimate each campaign's ``risk`` of missing its monthly target with logistic regression.

    The features are the projected month-end gaps to the target at each rate, scaled by the
    projection's standard deviation. Until closed months include both outcomes, the risk falls back
    to the sigmoid of the first feature.
    """
    snapshot_date = F.col("snapshot_date")
    is_before_cutoff = (snapshot_date < report_date) & (
        F.dayofmonth(snapshot_date) < report_date.day
    )
    campaign_months = get_recorded_targets(
        monitor_history.filter(is_before_cutoff)
    ).join(
        _count_monthly_sessions(hits, report_date), ["campaign", "month_key"], "left"
    )
    features = {
        f"{rate_col}_gap": _gap_to_target(rate_col) for rate_col in RATE_WINDOW_DAYS
    }
    features["size"] = F.log("target")
    examples = materialized(
        _with_rates(campaign_months.fillna(0), report_date).withColumns(
            {**features, "missed": F.col("actual_sessions") < F.col("target")}
        )
    )
    closed, current = _split_closed_and_current(examples, report_date)
    if closed.select("missed").distinct().count() < 2:
        scored = current.withColumn("risk", 1 / (1 + F.exp(-F.col("month_rate_gap"))))
    else:
        training = closed.withColumn("label", F.col("missed").cast("double"))
        model = _build_pipeline(
            list(features), LogisticRegression(regParam=REG_PARAM)
        ).fit(training)
        scored = model.transform(current).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    return scored.select("campaign", "target", "risk", "missed")


def _count_monthly_sessions(hits: DataFrame, report_date: date) -> DataFrame:
    """Count sessions per campaign and month, in total and by start day within each rate window."""
    day = F.col("day")
    days_elapsed = report_date.day - 1
    window_counts = (
        F.count_if(day.between(days_elapsed - window_days + 1, days_elapsed)).alias(
            f"{name}_sessions"
        )
        for name, window_days in RATE_WINDOW_DAYS.items()
    )
    return (
        filter_dated_hits(filter_countable_hits(hits))
        .filter(F.col("datekey") <= date_to_datekey(Period.month_of(report_date).last))
        .groupBy("campaign", "month_key", "session_key")
        .agg((F.min("datekey") % 100).alias("day"))
        .groupBy("campaign", "month_key")
        .agg(
            F.count("*").alias("actual_sessions"),
            F.count_if(day <= days_elapsed).alias("mtd_sessions"),
            F.min("day").alias("earliest_day"),
            F.max("day").alias("latest_day"),
            *window_counts,
        )
    )


def _with_rates(campaign_months: DataFrame, report_date: date) -> DataFrame:
    days_elapsed = report_date.day - 1
    rates = {
        name: F.col(f"{name}_sessions") / max(min(window_days, days_elapsed), 1)
        for name, window_days in RATE_WINDOW_DAYS.items()
    }
    days_in_month = F.dayofmonth(F.last_day(datekey_to_date("first_day")))
    return campaign_months.withColumn(
        "first_day", F.col("month_key") * 100 + 1
    ).withColumns(
        {**rates, "days_left": F.greatest(days_in_month - days_elapsed, F.lit(0))}
    )


def _gap_to_target(rate_col: str) -> Column:
    expected_remaining = F.col(rate_col) * F.col("days_left")
    return F.asinh(
        (F.col("target") - F.col("mtd_sessions") - expected_remaining)
        / F.sqrt(expected_remaining + 1)
    )


def _split_closed_and_current(
    campaign_months: DataFrame, report_date: date
) -> tuple[DataFrame, DataFrame]:
    is_current = F.col("month_key") == date_to_datekey(report_date) // 100
    return campaign_months.filter(~is_current), campaign_months.filter(is_current)


def _build_pipeline(feature_cols: list[str], predictor: Predictor) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            predictor,
        ]
    )
