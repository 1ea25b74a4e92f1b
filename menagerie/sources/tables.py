"""Reading the raw input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from menagerie import schemas


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet``, keeping only ``columns`` so the scan is pruned."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def catalog_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_pages", schemas.CATALOG_PAGE_COLUMNS)


def creature_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "creature_docs", schemas.FETCH_LOG_COLUMNS)


def generation_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "generation_docs", schemas.FETCH_LOG_COLUMNS)


def staged_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staged_files", schemas.STAGED_FILE_COLUMNS)


def species_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "species_docs", schemas.FETCH_LOG_COLUMNS)
