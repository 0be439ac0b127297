"""Reader for CSV extracts."""

from pyspark.sql import DataFrame, SparkSession

from tidemart.model.schemas import TEXT, columns

_CSV_OPTIONS = {"header": True, "escape": '"', "enforceSchema": False}


def read_text_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as string columns named by the header. Empty fields become null.

    Lines with too few or too many fields are also preserved in `malformed_line`. Mismatched
    headers across files raise an error, so values never end up in the wrong column.
    """
    column_names = spark.read.csv(path, **_CSV_OPTIONS).columns
    schema = columns(**dict.fromkeys(column_names, TEXT), malformed_line=TEXT)
    return spark.read.csv(
        path, schema, columnNameOfCorruptRecord="malformed_line", **_CSV_OPTIONS
    )
