"""Read corpus tables from a data directory and locate public tokenizer vocabulary files."""

import os

from pyspark.sql import DataFrame, SparkSession

from comeback.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG",
    "labels": "doc_id LONG, quality INT, toxic INT",
    "embeddings": "vec_id LONG, embedding ARRAY<FLOAT>, label INT",
    "conversations": "conv_id LONG, turn LONG, role STRING, text STRING",
    "pages": "page_id LONG, url STRING, html STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its stored schema, which is expected to include the columns in ``SCHEMAS``."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
