"""Filter documents by id without shuffling their text, provided the id set is small enough."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tidemart.operators.membership import with_id_flags


def exclude_ids(df: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer `key` is null or not in `excluded_df`, keeping all columns."""
    packed_df = df.select(col(key).alias("id"), struct("*").alias("row"))
    ids_df = excluded_df.select(col(key).alias("id"))
    return (
        with_id_flags(packed_df, ids_df, "id", unwanted="true")
        .filter("NOT unwanted")
        .select("row.*")
    )
