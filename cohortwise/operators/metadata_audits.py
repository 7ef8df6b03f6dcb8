"""Sample record audits that help curators write and validate registry entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode_outer,
    lit,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
    when,
)

from cohortwise.functions.samples import is_labeled
from cohortwise.functions.text import strip_to_null
from cohortwise.operators.metadata import effective_rules
from cohortwise.operators.skew import join_summary
from cohortwise.vocabulary import LABEL, STUDY

# Matches the prefix of a positional field such as "characteristics_ch1.12.biopsy time".
POSITION_PREFIX = r"\Acharacteristics_ch1\.[0-9]+\."


def record_fields(records: DataFrame) -> DataFrame:
    """Explode to one row per record and attribute name, keeping the first `value` (null if blank)."""
    attributes = records.select(
        STUDY, "record_id", col("attributes.name").alias("names"), "attributes"
    ).select(STUDY, "record_id", "names", posexplode("attributes"))
    is_first = array_position("names", col("col.name")) == col("pos") + 1
    return attributes.where(is_first).select(
        STUDY,
        "record_id",
        col("col.name").alias("field_name"),
        strip_to_null(col("col.value")).alias("value"),
    )


def rule_lookup(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Return effective rules per study with records, and configured fields that no record has."""
    rules = effective_rules(registry)
    configured = concat(
        array("sample_id_column"), "response_label_fields", "timepoint_fields"
    )
    expected_fields = rules.select(STUDY, array_compact(configured).alias("configured"))
    present_fields = (
        join_summary(records, expected_fields, [STUDY], "left")
        .select(STUDY, explode_outer(array_intersect("configured", "attributes.name")))
        .groupBy(STUDY)
        .agg(collect_set("col").alias("present"))
    )
    return present_fields.join(rules, STUDY, "left").select(
        STUDY,
        coalesce("entry_count", lit(0)).alias("entry_count"),
        "entry_no",
        "sample_id_column",
        "response_label_fields",
        "timepoint_fields",
        "baseline_values",
        sort_array(array_except(array_compact(configured), "present")).alias(
            "absent_fields"
        ),
    )


def field_profile(records: DataFrame) -> DataFrame:
    """Profile each study's fields: non-blank count, distinct count and most frequent value."""
    is_populated = col("value").isNotNull()
    frequency_key = when(is_populated, struct(-col("n"), "value"))
    field_stats = (
        record_fields(records)
        .groupBy(STUDY, "field_name", "value")
        .agg(count("value").alias("n"))
        .groupBy(STUDY, "field_name")
        .agg(
            F.sum("n").alias("filled_records"),
            count("value").alias("distinct_values"),
            F.min(frequency_key)["value"].alias("top_value"),
            F.max("n").alias("top_count"),
        )
    )
    record_counts = records.groupBy(STUDY).agg(count("*").alias("study_records"))
    return join_summary(field_stats, record_counts, [STUDY]).select(
        STUDY, "field_name", "study_records", *field_stats.columns[2:]
    )


def position_drift(records: DataFrame) -> DataFrame:
    """Find characteristics populated at several positions in a study, which need fallback fields."""
    field_name = col("field_name")
    group_keys = [STUDY, "characteristic"]
    populated = (
        record_fields(records)
        .where(col("value").isNotNull() & field_name.rlike(POSITION_PREFIX))
        .withColumn("characteristic", regexp_replace(field_name, POSITION_PREFIX, ""))
    )
    names_by_frequency = sort_array(collect_list(struct(-col("n"), field_name)))[
        "field_name"
    ]
    positions = (
        populated.groupBy(*group_keys, field_name)
        .agg(count("*").alias("n"))
        .groupBy(*group_keys)
        .agg(names_by_frequency.alias("field_names"))
        .where(size("field_names") > 1)
    )
    record_counts = (
        populated.groupBy(*group_keys, "record_id")
        .agg((F.min("value") != F.max("value")).alias("conflicts"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("filled_records"),
            count_if("conflicts").alias("conflicting_records"),
        )
    )
    return positions.join(record_counts, group_keys)


def response_wordings(metadata: DataFrame) -> DataFrame:
    """Count records per study and raw response value, with the mapped label and mapping state."""
    mapping_state = (
        when(col("response_raw").isNull(), "missing")
        .when(col(LABEL).isNull(), "unmapped")
        .when(is_labeled(), "usable")
        .otherwise("other_label")
    )
    grouped = metadata.groupBy(
        STUDY, "response_raw", LABEL, mapping_state.alias("mapping_state")
    )
    return grouped.agg(count("*").alias("record_count"))


def timepoint_sources(parsed: DataFrame) -> DataFrame:
    """Count `apply_rules` records by study, timepoint and the fallback field that supplied it."""
    grouped = parsed.where("registered").groupBy(
        STUDY,
        col("timepoint_field_rank").alias("field_rank"),
        col("timepoint_field").alias("field_name"),
        "timepoint_raw",
        "timepoint",
    )
    return grouped.agg(count("*").alias("record_count"))
