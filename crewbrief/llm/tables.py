"""Read the corpus tables: ``documents``, ``labels``, ``benchmark`` and ``embeddings``."""

from pyspark.sql import DataFrame, SparkSession

from crewbrief.sources.folder import repartition_small_scan


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning if the scan has so few splits that half the cores would be idle."""
    return repartition_small_scan(
        read_table(spark, data_dir, "documents"), _path(data_dir, "documents"), "doc_id"
    )


def _path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"
