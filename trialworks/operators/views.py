"""Publishing tables and results as session views, and running SQL over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def create_result_view(df: DataFrame, name: str) -> DataFrame:
    """Publishes ``df`` as a lazy temp view ``name`` (replacing any older one) and reads it back."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def literal_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table of constants, such as a value domain, with a DDL schema."""
    return spark.createDataFrame(rows, schema)


def query_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Registers each keyword table as a temp view of that name and runs ``sql`` over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
