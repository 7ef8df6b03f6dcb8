"""Reader for the study registry, stored as a table or a hand-edited YAML or JSON file."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, map_entries, posexplode, udf

from cohortwise import schemas

_DOCUMENT_SCHEMA = f"""
    datasets array<struct<
        accession: string, sample_id_column: string,
        response_label_fields: array<string>, timepoint_fields: array<string>,
        response_mapping: map<string, string>, baseline_values: array<string>,
        layout: {schemas.LAYOUT}>>"""


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read registry entries from Parquet or the `datasets` list of a .yml, .yaml or .json file."""
    if not path.endswith((".yml", ".yaml", ".json")):
        return spark.read.schema(schemas.STUDY_REGISTRY).parquet(path)
    text = col("value")
    if not path.endswith(".json"):
        text = udf(_yaml_to_json, useArrow=True)(text)
    document = from_json(text, _DOCUMENT_SCHEMA, {"mode": "FAILFAST"})
    entries = spark.read.text(path, wholetext=True).select(
        posexplode(document["datasets"])
    )
    mapping = map_entries("response_mapping").cast(
        "array<struct<name: string, value: string>>"
    )
    return entries.select(
        (col("pos") + 1).cast("bigint").alias("entry_no"), "col.*"
    ).withColumn("response_mapping", mapping)


def _yaml_to_json(text: str) -> str:
    """Convert YAML to JSON, keeping scalars as strings so "yes" and "no" do not become booleans."""
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            "YAML registries need PyYAML; use JSON or Parquet instead."
        ) from error
    entries = yaml.load(text, Loader=yaml.BaseLoader)["datasets"]
    cleaned = [
        {key: value for key, value in entry.items() if value != ""} for entry in entries
    ]
    return json.dumps({"datasets": cleaned})
