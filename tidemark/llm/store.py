"""Where operators find vocabularies and keep intermediate results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from tidemark.session import fresh_folder


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows written as Parquet and read again, so that a lost executor costs no earlier step."""
    path = fresh_folder(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """A file in the folder of tokenizers, which is the one that TOKENIZER_DIR names unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
