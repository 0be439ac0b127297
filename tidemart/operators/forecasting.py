"""Daily sales forecasting using a linear trend with weekday and month effects.

Every group is fitted to the same days, so all share one design matrix, which depends only on the
calendar and is decomposed once. Each coefficient is then a weighted sum of a group's daily
sales, so one aggregation fits all groups, and days without sales need no rows.
"""

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import ArrayType

from tidemart.model.schemas import DATE, DOUBLE, columns
from tidemart.sources.frames import create_literal_df

# Dummy variables that follow the intercept and day index in the design matrix. Monday and January
# are the baselines, whose effect is 0.
_WEEKDAYS = range(1, 7)
_MONTHS = range(2, 13)

_DAY_WEIGHTS_SCHEMA = columns(
    calendar_date=DATE, weights=ArrayType(DOUBLE), basis=ArrayType(DOUBLE)
)


def fit_trend(
    daily_sales: DataFrame, by: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Fit each group by ordinary least squares from `start_date` to `end_date`, inclusive.

    `daily_sales` has at most one row of `total_sales` per group and `calendar_date`; a missing day
    counts as 0. The result has one row per group with data in that range: the `intercept`
    at `origin`, `daily_trend`, `weekday_effects` from Monday, `month_effects` and `train_rmse`.
    """
    days = [
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    ]
    design_matrix = np.array(
        [_build_design_row(day, start_date) for day in days], dtype=float
    )
    weights = np.linalg.pinv(design_matrix).T
    rank = np.linalg.matrix_rank(design_matrix)
    basis = np.linalg.svd(design_matrix, full_matrices=False).U[:, :rank]
    weight_rows = zip(days, weights.tolist(), basis.tolist(), strict=True)
    day_weights = create_literal_df(
        daily_sales.sparkSession, weight_rows, _DAY_WEIGHTS_SCHEMA
    )

    coefficients = ", ".join(
        f"sum(sales * weights[{i}])" for i in range(design_matrix.shape[1])
    )
    explained_sum_squares = " + ".join(
        f"pow(sum(sales * basis[{i}]), 2)" for i in range(rank)
    )
    return (
        daily_sales.withColumn("sales", expr("double(total_sales)"))
        .join(broadcast(day_weights), "calendar_date")
        .groupBy(*by)
        .agg(
            expr(f"array({coefficients}) AS fitted"),
            expr(
                f"greatest(sum(sales * sales) - ({explained_sum_squares}), 0) AS squared_error"
            ),
        )
        .selectExpr(
            *by,
            f"DATE '{start_date}' AS origin",
            "fitted[0] AS intercept",
            "fitted[1] AS daily_trend",
            f"array_prepend(slice(fitted, 3, {len(_WEEKDAYS)}), 0D) AS weekday_effects",
            f"array_prepend(slice(fitted, -{len(_MONTHS)}, {len(_MONTHS)}), 0D) AS month_effects",
            f"sqrt(squared_error / {len(days)}) AS train_rmse",
        )
    )


def forecast(models: DataFrame, start_date: date, horizon_days: int) -> DataFrame:
    """Add each model's `forecast_sales`, neither rounded nor clipped, for each `forecast_date`."""
    end_date = start_date + timedelta(days=horizon_days - 1)
    forecast_date = (
        f"explode(sequence(DATE '{start_date}', DATE '{end_date}')) AS forecast_date"
    )
    forecast_sales = """intercept + daily_trend * datediff(forecast_date, origin)
               + weekday_effects[weekday(forecast_date)]
               + month_effects[month(forecast_date) - 1] AS forecast_sales"""
    return models.selectExpr("*", forecast_date).selectExpr("*", forecast_sales)


def _build_design_row(day: date, origin: date) -> list[float]:
    weekday_dummies = (day.weekday() == weekday for weekday in _WEEKDAYS)
    return [
        1,
        (day - origin).days,
        *weekday_dummies,
        *(day.month == month for month in _MONTHS),
    ]
