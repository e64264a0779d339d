"""Read corpus tables and validate them against their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lullwatch.sources.tables import validate_schema

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and validate its schema. Extra columns are preserved."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    validate_schema(df.schema, StructType.fromDDL(CORPUS_TABLES[name]), path)
    return df
