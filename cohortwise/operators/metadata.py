"""Registry-driven parsing of sample records.

Field names and raw values vary between studies. The registry defines each study's source fields
and value mappings, so adding a study requires a registry entry rather than new code.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    to_json,
)

from cohortwise import schemas
from cohortwise.functions.attributes import first_non_blank, has_name, get_value
from cohortwise.functions.samples import normalize_timepoint, sample_key
from cohortwise.functions.text import strip
from cohortwise.operators.skew import join_summary
from cohortwise.vocabulary import (
    BASELINE,
    LABEL,
    ON_TREATMENT,
    SAMPLE,
    SAMPLE_KEY,
    STUDY,
    DEFAULT_LAYOUT,
    Layout,
)

METADATA_COLUMNS = (
    "record_id",
    SAMPLE,
    "response_raw",
    LABEL,
    "timepoint_raw",
    "timepoint",
    STUDY,
    "patient_label",
    SAMPLE_KEY,
)
_RULE_LISTS = (
    "response_label_fields",
    "timepoint_fields",
    "response_mapping",
    "baseline_values",
)


def fill_layout_defaults(df: DataFrame, defaults: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Fill null `layout` fields with defaults, adding the column if it is missing."""
    layout = col("layout") if "layout" in df.columns else lit(None).cast(schemas.LAYOUT)
    fields = (
        coalesce(layout[name], lit(v)).alias(name)
        for name, v in asdict(defaults).items()
    )
    return df.withColumn("layout", struct(*fields))


def with_layout(df: DataFrame, registry: DataFrame | None) -> DataFrame:
    """Add the study's `layout` to each sheet or file, using the default for unregistered studies."""
    if registry is not None:
        df = df.join(effective_rules(registry).select(STUDY, "layout"), STUDY, "left")
    return fill_layout_defaults(df)


def effective_rules(registry: DataFrame) -> DataFrame:
    """Return each study's first registry entry, with defaults applied, and its `entry_count`."""
    rule_lists = (coalesce(name, array()).alias(name) for name in _RULE_LISTS)
    entry = struct("entry_no", "sample_id_column", *rule_lists, "layout")
    return (
        fill_layout_defaults(registry)
        .groupBy(col("accession").alias(STUDY))
        .agg(count("*").alias("entry_count"), min_by(entry, "entry_no").alias("entry"))
        .select(STUDY, "entry_count", "entry.*")
    )


def serialize_rules(registry: DataFrame) -> DataFrame:
    """Serialize each study's effective `rules` to JSON, independent of the entry's position."""
    rules = to_json(struct("sample_id_column", *_RULE_LISTS, "layout"))
    return effective_rules(registry).select(STUDY, rules.alias("rules"))


def apply_rules(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Parse every record into the `parse_metadata` columns plus four diagnostic columns.

    `registered` is false for a study without rules, `has_id_field` indicates whether the record has
    the configured id attribute, and `timepoint_field` and `timepoint_field_rank` name the fallback
    that supplied the timepoint. Other columns of `records` pass through, except `attributes`.
    """
    attributes = col("attributes")
    layout = col("layout")
    suffixes = {
        BASELINE: layout["baseline_suffix"],
        ON_TREATMENT: layout["on_treatment_suffix"],
    }
    extracted = join_summary(
        records, effective_rules(registry), [STUDY], "left"
    ).withColumns(
        {
            "response_raw": first_non_blank(attributes, col("response_label_fields"))[
                "value"
            ],
            "time": first_non_blank(attributes, col("timepoint_fields")),
            "patient_label": strip(get_value(attributes, layout["patient_field"])),
        }
    )
    timepoint = normalize_timepoint(col("time.value"), col("baseline_values"))
    return extracted.select(
        *records.drop("attributes").columns,
        strip(get_value(attributes, col("sample_id_column"))).alias(SAMPLE),
        "response_raw",
        get_value(col("response_mapping"), col("response_raw")).alias(LABEL),
        col("time.value").alias("timepoint_raw"),
        timepoint.alias("timepoint"),
        "patient_label",
        sample_key(col("patient_label"), timepoint, suffixes).alias(SAMPLE_KEY),
        col("entry_count").isNotNull().alias("registered"),
        has_name(attributes, col("sample_id_column")).alias("has_id_field"),
        col("time.name").alias("timepoint_field"),
        col("time.rank").alias("timepoint_field_rank"),
    )


def parse_metadata(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Extract the sample id, response, timepoint and matrix key from registered studies' records."""
    return apply_rules(records, registry).where("registered").select(*METADATA_COLUMNS)
