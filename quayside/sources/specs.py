"""Read importer specs from YAML files. A spec maps an image to the importer for its jobs."""

from __future__ import annotations

import re
from typing import Any

import yaml
from pyspark.sql import DataFrame, SparkSession

from quayside.schemas import IMPORTER_SPECS
from quayside.sources.folders import escape_glob
from quayside.sources.frames import create_local_df


class _TextLoader(yaml.BaseLoader):
    """A YAML loader that parses every scalar as a string, except for null literals."""


_NULL_TAG = "tag:yaml.org,2002:null"
_TextLoader.add_implicit_resolver(
    _NULL_TAG, re.compile("(~|null|Null|NULL|)$"), ["~", "n", "N", ""]
)
_TextLoader.add_constructor(_NULL_TAG, lambda loader, node: None)


def read_specs(spark: SparkSession, specs_dir: str) -> DataFrame:
    """Return one row per YAML file, with its ``name``, ``py_module``, ``image`` and metadata.

    Non-null values are preserved verbatim as strings. Duplicate specs for an image do not raise
    here; they make that image's events ambiguous without affecting other images.

    Raises:
        ValueError: A file is not a valid YAML mapping of those fields.
    """
    files_df = spark.read.text(
        escape_glob(specs_dir), wholetext=True, pathGlobFilter="*.{yaml,yml}"
    )
    spec_files = sorted(files_df.select("_metadata.file_name", "value").collect())
    return create_local_df(
        spark, (_parse_spec(name, text) for name, text in spec_files), IMPORTER_SPECS
    )


def _parse_spec(file_name: str, text: str) -> dict[str, Any]:
    try:
        spec = yaml.load(text, _TextLoader)
    except yaml.YAMLError as error:
        raise ValueError(f"The spec {file_name} is not valid YAML: {error}") from error
    if not isinstance(spec, dict):
        raise ValueError(f"The spec {file_name} must be a mapping")
    metadata = spec.get("importer_meta") or {}
    fields = {field: spec.get(field) for field in ("name", "py_module", "image")}
    if not isinstance(metadata, dict) or not _all_strings_or_none(
        *fields.values(), *metadata.values()
    ):
        raise ValueError(
            f"The fields and metadata of the spec {file_name} must be plain values"
        )
    metadata_entries = [{"key": key, "value": value} for key, value in metadata.items()]
    return {"spec_file": file_name, **fields, "importer_meta": metadata_entries}


def _all_strings_or_none(*values: Any) -> bool:
    return all(isinstance(value, str | None) for value in values)
