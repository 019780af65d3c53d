"""Plain Parquet tables."""

from pyspark.sql import DataFrame


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` under ``folder``, overwriting any existing table, and read it back."""
    path = f"{folder}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
