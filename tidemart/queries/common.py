"""Shared query helpers: the reporting date, warehouse creation and output formatting."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructField

from tidemart.measures import SilverStar
from tidemart.model import schemas
from tidemart.model.batch import Batch
from tidemart.model.calendar import Calendar
from tidemart.model.feeds import Dimension
from tidemart.plans.setup import adopt_silver, get_max_input_batch_id
from tidemart.plans.warehouse import Warehouse
from tidemart.sources.inputs import InputTables
from tidemart.sources.scratch import create_scratch_folder

NOW = datetime(2024, 12, 3)
CALENDAR = Calendar.of_years(2021, 2024)

FACT_COLUMNS = (*schemas.ORDER_LINE.names, "load_lsn", "load_ts")


def create_warehouse(inputs: InputTables, *silver_tables: str) -> Warehouse:
    """Create an isolated warehouse for one query, seeded with the named input tables."""
    warehouse = Warehouse(
        inputs.spark, create_scratch_folder(inputs.spark, "warehouse").path, CALENDAR
    )
    adopt_silver(warehouse, inputs, silver_tables)
    return warehouse


def create_resumed_warehouse(inputs: InputTables, *silver_tables: str) -> Warehouse:
    """Like `create_warehouse`, but continue from the highest batch ID in the named tables."""
    warehouse = create_warehouse(inputs)
    adopt_silver(
        warehouse, inputs, silver_tables, get_max_input_batch_id(inputs, silver_tables)
    )
    return warehouse


def create_next_batch(warehouse: Warehouse) -> Batch:
    return Batch(warehouse.next_batch_id(), NOW)


def read_silver_star(spark: SparkSession, data_dir: str) -> SilverStar:
    """Return a star schema over the silver and lookup tables in `data_dir`."""
    return SilverStar(InputTables(spark, data_dir), CALENDAR)


def format_output(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` (each `name` or `name AS alias`) and convert them to portable types.

    LSNs become hex strings. Validity timestamps become strings because pandas cannot represent
    year 9999. Monetary totals are cast to a common decimal type.
    """
    select_exprs = []
    for column in columns or df.columns:
        name, _, alias = column.partition(" AS ")
        select_exprs.append(f"{_to_portable_expr(df.schema[name])} AS {alias or name}")
    return df.selectExpr(*select_exprs)


def format_versions(
    versions_df: DataFrame, dimension: Dimension, *extra_columns: str
) -> DataFrame:
    """Select and format a dimension's payload, validity and LSN columns, plus any `extra_columns`."""
    columns = [*dimension.feed.payload.names, *schemas.VALIDITY.names, "load_lsn"]
    return format_output(versions_df, *columns, *extra_columns)


def _to_portable_expr(field: StructField) -> str:
    if field.dataType == schemas.LSN:
        return f"hex({field.name})"
    if field.name in ("valid_from", "valid_to"):
        # Avoid `date_format`: it converts via the session time zone and shifts times in DST gaps.
        return (
            f"overlay('0000-00-00 00:00:00.000000' PLACING string({field.name}) FROM 1)"
        )
    if isinstance(field.dataType, DecimalType) and field.dataType.precision > 19:
        return f"cast({field.name} AS {schemas.TOTAL.simpleString()})"
    return field.name
