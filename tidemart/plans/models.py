"""Jobs that build models and sketches from the star schema and persist them for reuse."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tidemart.measures import Selection, Star, between
from tidemart.measures.customers import customer_activity
from tidemart.measures.totals import compute_line_metrics
from tidemart.operators.clustering import MODEL_SCHEMA, ClusterModel, fit_clusters
from tidemart.operators.forecasting import fit_trend
from tidemart.operators.sketches import build_monthly_customer_sketches
from tidemart.plans.warehouse import Warehouse
from tidemart.sources.scratch import materialize

CLUSTER_MODEL_TABLE = "models_customer_clusters"


def store_customer_sketches(
    warehouse: Warehouse, star: Star, by: Sequence[str]
) -> DataFrame:
    """Store and return monthly customer sketches for each group."""
    sketches_df = build_monthly_customer_sketches(Selection(star, by).lines(), by)
    return warehouse.store("models_customer_sketches", sketches_df)


def cluster_customers(
    warehouse: Warehouse, star: Star, as_of_date: date, num_clusters: int = 4
) -> DataFrame:
    """Fit and store a clustering model, and return cluster assignments for customers with purchases."""
    activity_df = materialize(customer_activity(Selection(star), as_of_date))
    model = fit_clusters(activity_df, num_clusters)
    warehouse.store(CLUSTER_MODEL_TABLE, model.to_frame(warehouse.spark))
    return model.assign(activity_df)


def load_cluster_model(warehouse: Warehouse) -> ClusterModel:
    """Load the latest model stored by `cluster_customers`, for assigning new customers to clusters."""
    return ClusterModel.from_frame(
        warehouse.table(CLUSTER_MODEL_TABLE, MODEL_SCHEMA).read()
    )


def train_sales_forecast(
    warehouse: Warehouse,
    star: Star,
    by: Sequence[str],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Fit a daily sales trend per group over the date range, then store and return the coefficients."""
    training_data = Selection(
        star, [*by, "calendar_date"], {"order_date": between(start_date, end_date)}
    )
    coefficients_df = fit_trend(
        compute_line_metrics(training_data, "total_sales"), by, start_date, end_date
    )
    return warehouse.store("models_sales_forecast", coefficients_df)
