"""Ingestion checks that quarantine invalid rows or entire deliveries for the sender to fix."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from cardsift.config import Rules, Schema
from cardsift.functions.measures import percent
from cardsift.operators import cleaning, outliers
from cardsift.operators.conform import cast_to_schema, get_field_text, parse_field
from cardsift.operators.joins import lookup_join
from cardsift.plans import curation
from cardsift.sources import datasets
from cardsift.sources.workspace import checkpoint


def rejection_reason(
    deliveries_df: DataFrame,
    rules: Rules,
    schema: Schema,
    column_stats: Mapping[str, Column],
) -> Column:
    """Return the first reason curation rejects a raw row, or null if the row is accepted.

    Reasons are checked in order: `missing_<column>` and `malformed_<column>` for each critical
    column, then `outlier`.
    """
    reasons = [lit(None).cast("string")]
    for name in rules.critical:
        value = parse_field(deliveries_df, schema.field(name))
        reasons.append(
            when(get_field_text(deliveries_df, name).isNull(), f"missing_{name}")
        )
        reasons.append(when(value.isNull(), f"malformed_{name}"))
    for name, threshold in rules.outlier_thresholds.items():
        value = parse_field(deliveries_df, schema.field(name))
        filled_value = coalesce(value, lit(rules.defaults.get(name)))
        reasons.append(
            when(
                ~outliers.is_inlier(filled_value, column_stats[name], threshold),
                "outlier",
            )
        )
    return coalesce(*reasons)


def quarantine(
    deliveries_df: DataFrame,
    accepted_path: str,
    rejected_path: str,
    rules: Rules,
    schema: Schema,
) -> DataFrame:
    """Curate and write accepted rows; write and return the raw rejected rows with a `reason`.

    Both outputs use the same outlier bounds, so each row ends up in exactly one of them.
    """
    typed_df = cast_to_schema(deliveries_df, schema)
    column_stats = curation.measure(typed_df, rules)
    datasets.write_dataset(
        curation.clean(typed_df, rules, column_stats), accepted_path, ["category"]
    )
    flagged_df = deliveries_df.withColumn(
        "reason", rejection_reason(deliveries_df, rules, schema, column_stats)
    )
    return datasets.overwrite_and_read(
        flagged_df.dropna(subset=["reason"]), rejected_path
    )


def evaluate_deliveries(
    deliveries_df: DataFrame, rules: Rules, schema: Schema, max_bad_pct: float = 10
) -> DataFrame:
    """Return one result per `source_file`, passing if at most `max_bad_pct`% of rows are unusable."""
    flagged_df = cleaning.mark_incomplete(cast_to_schema(deliveries_df, schema), rules)
    counts_df = flagged_df.groupBy("source_file").agg(*cleaning.row_count_aggregates())
    rows_in = col("rows_in")
    rows_bad = col("rows_dropped")
    passed = rows_bad * 100 <= rows_in * max_bad_pct
    return counts_df.select(
        "source_file",
        rows_in,
        rows_bad.alias("rows_bad"),
        percent(rows_bad, rows_in).alias("bad_pct"),
        passed.alias("passed"),
        when(passed, rows_in - rows_bad).otherwise(0).alias("rows_released"),
    )


def apply_quality_gate(
    deliveries_df: DataFrame,
    released_path: str,
    held_path: str,
    rules: Rules,
    schema: Schema,
    max_bad_pct: float = 10,
) -> DataFrame:
    """Release the usable rows of passing deliveries and quarantine failing deliveries in full.

    Return the quality check result for each delivery.
    """
    results_df = checkpoint(
        evaluate_deliveries(deliveries_df, rules, schema, max_bad_pct)
    )
    failed_files_df = results_df.filter(~col("passed")).select("source_file")
    passed_df = lookup_join(
        deliveries_df, failed_files_df, ["source_file"], "left_anti"
    )
    datasets.write_dataset(
        cleaning.prepare_usable_rows(passed_df, schema, rules), released_path
    )
    datasets.write_dataset(
        lookup_join(deliveries_df, failed_files_df, ["source_file"], "left_semi"),
        held_path,
    )
    return results_df
