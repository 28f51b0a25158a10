"""Helpers for parsing command-line arguments and writing job output."""

import json
import pkgutil
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from tidemill.operators.models import ModelResponseCache, Quota
from tidemill.sources.database import Database
from tidemill.sources.exports import write_csv, write_json, write_parquet

_WRITERS = {"parquet": write_parquet, "csv": write_csv, "json": write_json}


def read_local_text(path: str) -> str:
    """Read a UTF-8 file from the local filesystem."""
    return Path(path).read_text(encoding="utf-8")


def load_database_config(config_file: str) -> Database:
    """Load database connection settings from a JSON file, which keeps passwords off the command line."""
    return Database(**json.loads(read_local_text(config_file)))


def load_answer_store(config_file: str, **quota_defaults: object) -> ModelResponseCache:
    """Build a model response cache from a JSON config file.

    The config requires `loader` and `answers` (the cache table). `arguments` and `quota` are optional.
    """
    config = json.loads(read_local_text(config_file))
    load_model = partial(
        pkgutil.resolve_name(config["loader"]), **config.get("arguments", {})
    )
    return ModelResponseCache(
        load_model, config["answers"], Quota(**quota_defaults | config.get("quota", {}))
    )


def write_or_show(
    df: DataFrame, output: str | None, output_format: str = "parquet"
) -> None:
    """Overwrite the `output` directory with the DataFrame, or show its first rows if no output is given."""
    if output_format not in _WRITERS:
        raise SystemExit(f"The output format is one of {', '.join(_WRITERS)}.")
    if output:
        _WRITERS[output_format](df, output)
    else:
        df.show(truncate=60)
