"""Catalog tables with crash-safe writes."""

from docklake.sinks.namespace import (
    DEFAULT_CATALOG,
    DEFAULT_SCHEMA,
    Layout,
    Namespace,
    scratch_schema,
)
from docklake.sinks.raw import RawTable
from docklake.sinks.staging import Batch
from docklake.sinks.tables import (
    AppendTable,
    ReplaceTable,
    SchemaMismatch,
    superseded_folders,
)

__all__ = [
    "DEFAULT_CATALOG",
    "DEFAULT_SCHEMA",
    "AppendTable",
    "Batch",
    "Layout",
    "Namespace",
    "RawTable",
    "ReplaceTable",
    "SchemaMismatch",
    "scratch_schema",
    "superseded_folders",
]
