"""Read corpus tables, stored as `<name>.parquet` in one directory, and locate tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

TOKENIZER_SETTING = "TOKENIZER_DIR"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark`, `embeddings` or `pages`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get(TOKENIZER_SETTING)
    if not directory:
        raise ValueError(
            f"give the folder that holds {filename}, or set {TOKENIZER_SETTING}"
        )
    return os.path.join(directory, filename)
