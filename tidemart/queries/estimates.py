"""Approximate aggregation and machine learning queries."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tidemart.measures import Selection
from tidemart.model.feeds import FACT_TABLE
from tidemart.operators import sketches
from tidemart.operators.forecasting import forecast
from tidemart.plans import models
from tidemart.queries.common import CALENDAR, NOW, create_warehouse, read_silver_star
from tidemart.sources.inputs import InputTables

ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_THRESHOLD = 0.01
TRAINING_DATE_RANGE = (date(2021, 7, 1), date(2024, 11, 27))
FORECAST_DAYS = 30


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per category by month, year and overall from stored monthly sketches."""
    warehouse = create_warehouse(InputTables(spark, data_dir))
    group_columns = ["category_name"]
    sketches_df = models.store_customer_sketches(
        warehouse, read_silver_star(spark, data_dir), group_columns
    )
    return sketches.estimate_unique_customers_by_period(
        sketches_df, group_columns, CALENDAR.first_day
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value by year and sales territory."""
    selection = Selection(
        read_silver_star(spark, data_dir), ["calendar_year", "territory_name"]
    )
    quantiles_df = sketches.estimate_order_value_quantiles(
        selection.lines(), selection.by, ORDER_VALUE_QUANTILES
    )
    return quantiles_df.withColumnRenamed("calendar_year", "order_year")


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product, customer and order keys that each account for at least 1% of fact rows."""
    fact_df = InputTables(spark, data_dir)[FACT_TABLE]
    return sketches.find_heavy_hitters(
        fact_df, ["product_id", "customer_id", "sales_order_id"], HEAVY_HITTER_THRESHOLD
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers with purchases into four clusters by recency, frequency and monetary value (RFM)."""
    warehouse = create_warehouse(InputTables(spark, data_dir))
    return models.cluster_customers(
        warehouse, read_silver_star(spark, data_dir), NOW.date()
    )


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast sales per product subcategory for the 30 days after `TRAINING_DATE_RANGE`."""
    warehouse = create_warehouse(InputTables(spark, data_dir))
    group_columns = ["product_subcategory_id"]
    star, (first_day, last_day) = read_silver_star(spark, data_dir), TRAINING_DATE_RANGE
    fitted_models = models.train_sales_forecast(
        warehouse, star, group_columns, first_day, last_day
    )
    forecast_df = forecast(fitted_models, last_day + timedelta(days=1), FORECAST_DAYS)
    return forecast_df.select(
        *group_columns, "forecast_date", "forecast_sales", "train_rmse"
    )
