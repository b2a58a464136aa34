"""Reports on stored transactions: sanity checks, imputation, name variants and reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    unix_seconds,
    when,
)

from cardsift.config import Schema
from cardsift.functions.clock import utc_date
from cardsift.functions.geo import is_valid_coordinate
from cardsift.functions.names import comparable_name
from cardsift.functions.parsing import parse_date
from cardsift.layout import EVENT_TIME_COL, UNKNOWN_CATEGORY, UNKNOWN_MERCHANT
from cardsift.operators.conform import cast_to_schema
from cardsift.operators.joins import lookup_join
from cardsift.operators.ranking import mode_with_count
from cardsift.operators.shapes import labels
from cardsift.sources.workspace import checkpoint


def sanity_check_conditions() -> dict[str, Column]:
    """Return the violation condition of each sanity check by name. Nulls are not violations."""
    return {
        "label": ~col("is_fraud").isin(0, 1),
        "home_position": ~is_valid_coordinate(col("lat"), col("long")),
        "merchant_position": ~is_valid_coordinate(col("merch_lat"), col("merch_long")),
        "clock": col("unix_time") != unix_seconds(EVENT_TIME_COL),
        "birth_date": parse_date(col("dob")) > utc_date(col(EVENT_TIME_COL)),
    }


def consistency_violations(transactions: DataFrame) -> DataFrame:
    """Count the rows and distinct cards that violate each rule in `sanity_check_conditions`."""
    rules = sanity_check_conditions()
    violated_rules = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    violations_df = transactions.select(
        explode(violated_rules).alias("rule"), "cc_num"
    ).dropna()
    all_rules_df = labels(transactions.sparkSession, "rule", list(rules))
    return (
        violations_df.unionByName(all_rules_df, allowMissingColumns=True)
        .groupBy("rule")
        .agg(
            count("cc_num").alias("violations"), count_distinct("cc_num").alias("cards")
        )
    )


def impute_category(transactions: DataFrame) -> DataFrame:
    """Return unknown-category rows with their merchant's most frequent category and its `support`."""
    is_unknown = col("category") == UNKNOWN_CATEGORY
    modes_df = (
        transactions.filter(~is_unknown & (col("merchant") != UNKNOWN_MERCHANT))
        .groupBy("merchant", "category")
        .count()
        .groupBy("merchant")
        .agg(mode_with_count(col("category"), col("count")).alias("usual"))
    )
    return lookup_join(
        transactions.filter(is_unknown), checkpoint(modes_df), ["merchant"]
    ).select(
        *transactions.columns,
        coalesce("usual.value", "category").alias("imputed_category"),
        coalesce("usual.count", lit(0)).alias("support"),
    )


def merchant_spellings(transactions: DataFrame) -> DataFrame:
    """Find merchant names that differ from a more frequent one only in case, spacing or Unicode form.

    Reports that match names exactly treat each variant as a separate merchant; use this mapping to
    normalize them.
    """
    spellings_df = checkpoint(
        transactions.groupBy("merchant")
        .agg(count("*").alias("transactions"))
        .withColumn("name", comparable_name(col("merchant")))
    )
    mode = mode_with_count(col("merchant"), col("transactions"))
    canonical_df = spellings_df.groupBy("name").agg(
        mode["value"].alias("usual_spelling"), mode["count"].alias("usual_transactions")
    )
    return (
        lookup_join(spellings_df, checkpoint(canonical_df), ["name"], "inner")
        .filter(col("merchant") != col("usual_spelling"))
        .drop("name")
    )


def reconcile(
    transactions: DataFrame, reports_df: DataFrame, schema: Schema
) -> DataFrame:
    """Reconcile a provider's report with the stored rows, returning one `status` per transaction id.

    The provider covers only some merchants, so a stored transaction is flagged as unreported only
    if its merchant appears in the report. The two sides are unioned and aggregated rather than
    joined, so duplicate ids cause no fan-out.
    """
    reports_df = cast_to_schema(reports_df, schema)
    covered_merchants_df = (
        reports_df.select("merchant").distinct().withColumn("in_scope", lit(True))
    )
    compare_cols = ["trans_num", "amt", "is_fraud"]
    history_df = lookup_join(
        transactions.select(*compare_cols, "merchant"),
        checkpoint(covered_merchants_df),
        ["merchant"],
    )
    provider_df = reports_df.select(
        *compare_cols, lit(True).alias("in_scope"), lit(True).alias("reported")
    )
    history_rows = count_if(col("reported").isNull())
    provider_rows = count("reported")
    status = (
        when(history_rows == 0, "provider_only")
        .when(provider_rows == 0, "history_only")
        .when(F.min("amt") != F.max("amt"), "amount_differs")
        .when(F.min("is_fraud") != F.max("is_fraud"), "label_differs")
        .otherwise("matched")
    )
    return (
        history_df.unionByName(provider_df, allowMissingColumns=True)
        .filter(col("trans_num") != "")
        .groupBy("trans_num")
        .agg(
            history_rows.alias("history_rows"),
            provider_rows.alias("provider_rows"),
            status.alias("status"),
            bool_or("in_scope").alias("in_scope"),
        )
        .filter("in_scope")
        .drop("in_scope")
    )
