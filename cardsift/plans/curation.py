"""Main curation job: turn a landing folder into a typed, cleaned and enriched dataset.

The input is read twice and never cached. The first pass counts rows and computes outlier bounds;
the second writes the output. The result is committed atomically as a new dataset version, and the
previous version can be restored.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from cardsift.config import (
    ConfigError,
    Rules,
    Schema,
    Settings,
    load_rules,
    load_schema,
    load_settings,
)
from cardsift.functions.parsing import column
from cardsift.layout import EVENT_TIME_COL
from cardsift.operators import cleaning, outliers
from cardsift.operators.conform import cast_to_schema
from cardsift.sources import datasets, landing, storage

log = logging.getLogger(__name__)


def run(
    spark: SparkSession,
    settings_file: str | Path | None = None,
    rules_file: str | Path | None = None,
    schema_file: str | Path | None = None,
    **overrides: Any,
) -> DataFrame:
    """Curate the configured landing folder and return the published rows.

    Omitted config files fall back to the defaults; `overrides` replace individual settings.
    """
    settings = load_settings(settings_file, **overrides)
    rules = load_rules(rules_file)
    schema = load_schema(schema_file)
    source_path = settings.require("raw_data_path")
    target_path = settings.require("optimized_data_path")
    storage.check_no_overlap(spark, source_path, target_path)
    return publish(read_deliveries(spark, settings, schema), settings, rules, schema)


def read_deliveries(
    spark: SparkSession, settings: Settings, schema: Schema
) -> DataFrame:
    """Read the configured landing folder with all columns as strings."""
    source_path = settings.require("raw_data_path")
    if settings.mixed_headers:
        return landing.read_mixed_deliveries(
            spark, source_path, schema.names, settings.csv_options
        )
    return landing.read_csv_directory(spark, source_path, settings.csv_options)


def publish(
    deliveries_df: DataFrame, settings: Settings, rules: Rules, schema: Schema
) -> DataFrame:
    """Overwrite the published dataset with the curated rows and return them as stored."""
    target_path = settings.require("optimized_data_path")
    curated_df = curate(deliveries_df, settings, rules, schema)
    if missing_keys := [
        key for key in settings.partition_keys if key not in curated_df.columns
    ]:
        raise ConfigError(f"the curated rows lack the partition keys {missing_keys}")
    dataset = datasets.VersionedDataset(deliveries_df.sparkSession, target_path)
    version = dataset.publish(curated_df, settings.partition_keys, settings.compression)
    log.info(
        "Published version %d of %s by %s",
        version.number,
        target_path,
        version.partition_by,
    )
    return dataset.scan(version)


def curate(
    deliveries_df: DataFrame, settings: Settings, rules: Rules, schema: Schema
) -> DataFrame:
    """Cast to the schema, drop incomplete rows, fill nulls, remove outliers and add time features."""
    if not settings.use_z_score_filter:
        rules = replace(rules, outlier_thresholds={})
    typed_df = cast_to_schema(deliveries_df, schema, settings.strict_types)
    outlier_stats = measure(typed_df, rules, every_column=settings.strict_types)
    return clean(typed_df, rules, outlier_stats, settings.partition_keys)


def measure(
    typed_df: DataFrame, rules: Rules, every_column: bool = False
) -> dict[str, Column]:
    """Run the first pass: log the incomplete row count and return outlier statistics for the rest.

    Strict casts only fail when a column is evaluated; `every_column` forces that evaluation here.
    """
    outlier_cols = list(rules.outlier_thresholds)
    cast_checks = [count(column(name)) for name in typed_df.columns if every_column]
    aggregates = [
        *cleaning.row_count_aggregates(),
        *cleaning.complete_row_stats(outlier_cols),
        *cast_checks,
    ]
    metrics = cleaning.mark_incomplete(typed_df, rules).agg(*aggregates).first()
    log.log(
        logging.WARNING if metrics["rows_dropped"] else logging.INFO,
        "Dropped %d of %d rows for nulls in the critical columns %s",
        metrics["rows_dropped"],
        metrics["rows_in"],
        list(rules.critical),
    )
    return {
        name: outliers.stats_to_literal(metrics[cleaning.stats_column_name(name)])
        for name in outlier_cols
    }


def clean(
    typed_df: DataFrame,
    rules: Rules,
    outlier_stats: Mapping[str, Column],
    partition_keys: Sequence[str] = (),
) -> DataFrame:
    """Run the second pass: clean and enrich each row. It is stateless, so it also works on streams.

    Time features are skipped if there is no event time column.
    """
    is_inlier = outliers.within_bounds(outlier_stats, rules.outlier_thresholds)
    cleaned_df = cleaning.drop_incomplete_and_fill(typed_df, rules).filter(is_inlier)
    if EVENT_TIME_COL in cleaned_df.columns:
        cleaned_df = cleaning.add_time_features(cleaned_df, rules.periods)
    return cleaning.prepare_for_publication(cleaned_df, partition_keys)
