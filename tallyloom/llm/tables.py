"""Training corpus tables and the column types that the operators expect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

COLUMN_TYPES = {
    "documents": {"doc_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
    "pages": {"page_id": "bigint", "url": "string"},
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table's Parquet file or directory, casting known columns and keeping any others."""
    cast_columns = {
        column: col(column).cast(dtype)
        for column, dtype in COLUMN_TYPES[table_name].items()
    }
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet").withColumns(
        cast_columns
    )
