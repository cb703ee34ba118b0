"""Read and write small JSON documents, such as settings."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.store import Table
from riskloom.sources.tables import create_literal_df

_SCHEMA = "value string"


def write_document(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write ``document`` to ``path`` as JSON, overwriting any existing document."""
    Table(spark, path, _SCHEMA, file_format="text").replace(
        create_literal_df(spark, [(json.dumps(document),)], _SCHEMA)
    )


def read_document_text(spark: SparkSession, path: str) -> str:
    """Read the text of a plain file, or of a document or single-row JSON report written by a job."""
    table = Table(spark, path, _SCHEMA, file_format="text")
    return (
        (table.read() if table.exists() else spark.read.text(path, wholetext=True))
        .first()
        .value
    )


def read_document(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the document at ``path`` with ``read_document_text`` and parse it as JSON."""
    return json.loads(read_document_text(spark, path))


def read_settings(spark: SparkSession, *paths: str) -> Settings:
    """Return the default settings with the overrides from each JSON document applied in order."""
    settings = DEFAULTS
    for path in paths:
        settings = settings.updated(read_document(spark, path))
    return settings
