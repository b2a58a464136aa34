"""Screen deliveries against the fraud rules.

Screening runs separately from curation because the outlier filter would remove the amounts that
the high-value rule is meant to detect.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from cardsift.config import Rules, Schema
from cardsift.functions.fingerprints import text_fingerprint
from cardsift.functions.measures import sum_aggs
from cardsift.layout import INGESTION_COLUMNS
from cardsift.operators.cleaning import prepare_usable_rows
from cardsift.operators.screening import FLAGS, add_flags
from cardsift.sources.workspace import materialize


def screen(deliveries_df: DataFrame, rules: Rules, schema: Schema) -> DataFrame:
    """Return the usable rows with a 0/1 flag for each fraud rule.

    If the duplicate check is enabled, rows with identical raw text are deduplicated across files.
    Splitting skewed card keys takes several passes, so the rows are cast once and materialized in
    the shared directory. Write the result inside `workspace.tidying` to clean them up afterwards.
    """
    raw_df = deliveries_df.drop(*INGESTION_COLUMNS)
    # Casting makes '5.0' and '5.00' equal; the fingerprint keeps them from being deduplicated.
    fingerprinted_df = raw_df.withColumn("_spelling", text_fingerprint(raw_df.columns))
    typed_df = materialize(prepare_usable_rows(fingerprinted_df, schema, rules))
    return add_flags(typed_df, rules).drop("_spelling")


def count_flags(screened_df: DataFrame) -> DataFrame:
    """Return a single row with the total transaction count and the count for each flag."""
    flag_cols = [name for name in FLAGS if name in screened_df.columns]
    return screened_df.agg(count("*").alias("transactions"), *sum_aggs(*flag_cols))
