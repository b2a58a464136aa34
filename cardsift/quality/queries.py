"""Entry points that run the data quality reports on a data directory with the bundled config."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardsift.config import load_rules, load_schema
from cardsift.layout import INGESTION_COLUMNS, EXPORT_FIELDS
from cardsift.operators.cleaning import prepare_usable_rows
from cardsift.quality import (
    amounts,
    deliveries,
    drafting,
    fields,
    labels,
    resends,
    stored,
)
from cardsift.sources.tables import (
    DELIVERIES,
    HISTORY,
    LABEL_UPDATES,
    LANDING_LINES,
    PROVIDER_REPORTS,
)
from cardsift.sources.workspace import resolve_job_dir


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landing file's header and per-line field counts against the export layout."""
    return deliveries.audit_files(LANDING_LINES.read(spark, data_dir))


def null_violations(
    spark: SparkSession, data_dir: str, schema_file: str | None = None
) -> DataFrame:
    """Count the delivered rows that are missing each required field."""
    return fields.null_violations(
        DELIVERIES.read(spark, data_dir), load_schema(schema_file)
    )


def type_violations(
    spark: SparkSession,
    data_dir: str,
    rules_file: str | None = None,
    schema_file: str | None = None,
) -> DataFrame:
    """Count the delivered values that violate each field's type or format."""
    rules = load_rules(rules_file)
    schema = load_schema(schema_file)
    return fields.count_type_violations(DELIVERIES.read(spark, data_dir), schema, rules)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export field: missing values, cardinality and most frequent value."""
    return fields.profile_columns(DELIVERIES.read(spark, data_dir), EXPORT_FIELDS)


def draft_schema_files(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Infer draft schema files for the export and the provider reports from their raw values."""
    output_dir = resolve_job_dir(spark, job_dir, "schema-drafts")
    draft_dfs = []
    for table in (DELIVERIES, PROVIDER_REPORTS):
        raw_df = table.read(spark, data_dir).drop(*INGESTION_COLUMNS)
        _, inferred_df = drafting.draft_schema(raw_df, output_dir, table.name)
        draft_dfs.append(inferred_df.select(lit(table.name).alias("dataset"), "*"))
    return draft_dfs[0].union(draft_dfs[1])


def cleaning_audit(
    spark: SparkSession,
    data_dir: str,
    rules_file: str | None = None,
    schema_file: str | None = None,
) -> DataFrame:
    """Count the delivered rows that curation drops, trims and keeps, with the outlier bounds."""
    rules = load_rules(rules_file)
    schema = load_schema(schema_file)
    return deliveries.cleaning_audit(DELIVERIES.read(spark, data_dir), rules, schema)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction ids delivered more than once, as exact duplicates or conflicting versions."""
    return deliveries.duplicate_keys(DELIVERIES.read(spark, data_dir))


def drop_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered rows with exact duplicates removed."""
    return deliveries.drop_exact_copies(DELIVERIES.read(spark, data_dir))


def restated_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each field changes when a transaction is redelivered."""
    return resends.restated_fields(DELIVERIES.read(spark, data_dir))


def unrepaired_transactions(
    spark: SparkSession,
    data_dir: str,
    rules_file: str | None = None,
    schema_file: str | None = None,
) -> DataFrame:
    """Find the transactions for which every delivered record was incomplete."""
    rules = load_rules(rules_file)
    schema = load_schema(schema_file)
    return resends.find_resend_candidates(
        DELIVERIES.read(spark, data_dir), rules, schema
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival delays, to judge when a day's data is complete."""
    return deliveries.compute_arrival_delays(DELIVERIES.read(spark, data_dir))


def delivery_calendar(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Report daily delivery volume, flagging days with no data or an unusually low or high count.

    Pass `as_of`, usually today, to detect a feed that has stopped.
    """
    return deliveries.check_daily_volume(DELIVERIES.read(spark, data_dir), until=as_of)


def consistency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that have valid types but fail a sanity check."""
    return stored.consistency_violations(HISTORY.read(spark, data_dir))


def impute_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a category for each stored row that has none."""
    history_df = HISTORY.read(spark, data_dir).select(
        "trans_num", "merchant", "amt", "category"
    )
    return stored.impute_category(history_df).drop("category")


def merchant_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map variant spellings of merchant names to the most frequent spelling."""
    return stored.merchant_spellings(HISTORY.read(spark, data_dir))


def reconcile_provider_reports(
    spark: SparkSession, data_dir: str, schema_file: str | None = None
) -> DataFrame:
    """Reconcile the antifraud provider's report with the stored transactions."""
    reports_df = PROVIDER_REPORTS.read(spark, data_dir)
    return stored.reconcile(
        HISTORY.read(spark, data_dir), reports_df, load_schema(schema_file)
    )


def provider_label_scores(
    spark: SparkSession, data_dir: str, schema_file: str | None = None
) -> DataFrame:
    """Compute precision and recall of the antifraud provider's labels per sales channel."""
    reports_df = PROVIDER_REPORTS.read(spark, data_dir)
    return labels.evaluate_provider_labels(
        HISTORY.read(spark, data_dir), reports_df, load_schema(schema_file)
    )


def verdict_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overturn rate and arrival latency of label updates per origin."""
    return labels.verdict_reliability(LABEL_UPDATES.read(spark, data_dir))


def outlier_filter_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fraud the outlier filter would remove at one to five standard deviations."""
    return amounts.measure_filter_impact(HISTORY.read(spark, data_dir))


def category_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts more than three standard deviations from their category mean."""
    columns = ["trans_num", "cc_num", "category", "amt", "is_fraud"]
    return amounts.find_category_outliers(HISTORY.read(spark, data_dir).select(columns))


def robust_amount_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact amount quartiles per category and the rows outside the IQR fences."""
    return amounts.compute_iqr_fences(HISTORY.read(spark, data_dir))


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the outlier filter until convergence and report what each iteration removes."""
    return amounts.trim_outliers_iteratively(HISTORY.read(spark, data_dir))


def amount_drift(
    spark: SparkSession,
    data_dir: str,
    rules_file: str | None = None,
    schema_file: str | None = None,
) -> DataFrame:
    """Measure the drift between delivered and stored amounts per category."""
    rules = load_rules(rules_file)
    schema = load_schema(schema_file)
    delivered_df = prepare_usable_rows(DELIVERIES.read(spark, data_dir), schema, rules)
    return amounts.compute_amount_drift(HISTORY.read(spark, data_dir), delivered_df)
