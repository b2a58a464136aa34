"""Impact analysis: dry-run proposed rules and schema against the current ones without publishing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from cardsift.config import Rules, Schema
from cardsift.functions.parsing import empty_as_null, parse_double
from cardsift.layout import UNKNOWN_CATEGORY
from cardsift.operators import cleaning, outliers
from cardsift.operators.conform import cast_to_schema
from cardsift.plans import curation
from cardsift.sources import datasets

Configuration = tuple[Rules, Schema]


def compare(
    deliveries_df: DataFrame,
    current: Configuration,
    proposed: Configuration,
    changed_path: str,
) -> DataFrame:
    """Count rows by category and by current and proposed outcome ('dropped', 'trimmed', 'published').

    Rows whose outcome changes are written to `changed_path` in raw form, with both outcomes. Both
    configurations are evaluated on the same row, so no join is needed and only counts are shuffled.
    """
    evaluated_df = deliveries_df.select(struct("*").alias("delivered"))
    for config_name, (rules, schema) in {
        "current": current,
        "proposed": proposed,
    }.items():
        evaluated_df = _with_outcome(evaluated_df, config_name, rules, schema)
    outcome_cols = ("current_outcome", "proposed_outcome")
    changed_df = evaluated_df.filter(col(outcome_cols[0]) != col(outcome_cols[1]))
    datasets.write_dataset(
        changed_df.select("delivered.*", *outcome_cols), changed_path
    )

    category = coalesce(empty_as_null(col("delivered.category")), lit(UNKNOWN_CATEGORY))
    return evaluated_df.groupBy(category.alias("category"), *outcome_cols).agg(
        count("*").alias("transactions"),
        count_if(parse_double(col("delivered.is_fraud")) == 1).alias("total_fraud"),
        *(
            count_if(name).alias(name)
            for name in ("current_flagged", "proposed_flagged")
        ),
    )


def _with_outcome(
    df: DataFrame, config_name: str, rules: Rules, schema: Schema
) -> DataFrame:
    typed_df = cast_to_schema(
        df.select("delivered.*", struct("*").alias("earlier")), schema
    )
    is_inlier = outliers.within_bounds(
        curation.measure(typed_df, rules), rules.outlier_thresholds
    )
    is_dropped = col(cleaning.INCOMPLETE_COLUMN)
    outcome = (
        when(is_dropped, "dropped").when(is_inlier, "published").otherwise("trimmed")
    )
    is_high_value = col("amt") > lit(rules.high_value_threshold)
    return cleaning.mark_incomplete(typed_df, rules).select(
        "earlier.*",
        outcome.alias(f"{config_name}_outcome"),
        (~is_dropped & is_high_value).alias(f"{config_name}_flagged"),
    )
