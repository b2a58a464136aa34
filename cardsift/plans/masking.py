"""Pseudonymize transactions for analysts, masking card and holder PII but keeping cards joinable."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, length, lit, sha2, when, year

from cardsift.config import Settings
from cardsift.functions.parsing import parse_date
from cardsift.layout import EVENT_TIME_COL
from cardsift.operators.shapes import create_local_df
from cardsift.sources import datasets

# Use an allowlist so that a newly added PII column cannot leak into the output.
UNMASKED_COLUMNS = (
    "gender",
    "state",
    EVENT_TIME_COL,
    "amt",
    "is_fraud",
    "merchant",
    "category",
)

# The last four digits of a shorter card number would reveal most of it.
MIN_CARD_LENGTH_FOR_LAST4 = 8


def mask(transactions_df: DataFrame, secret: str) -> DataFrame:
    """Tokenize the card number with a keyed hash and replace holder PII with the birth year."""
    # Pass the secret as a scalar subquery; a literal would be exposed in query plans and logs.
    secret_col = create_local_df(
        transactions_df.sparkSession, [(secret,)], "secret string"
    ).scalar()
    cc_num = col("cc_num")
    return transactions_df.select(
        "trans_num",
        sha2(concat(secret_col, lit(":"), cc_num), 256).alias("card_token"),
        when(length(cc_num) >= MIN_CARD_LENGTH_FOR_LAST4, cc_num.substr(-4, 4)).alias(
            "card_last4"
        ),
        year(parse_date(col("dob"))).alias("birth_year"),
        *UNMASKED_COLUMNS,
    )


def publish_masked(
    transactions_df: DataFrame, path: str, settings: Settings
) -> DataFrame:
    """Overwrite the masked dataset at `path` and return it."""
    masked_df = mask(transactions_df, settings.require("masking_secret"))
    datasets.write_dataset(masked_df, path, ["category"], settings.compression)
    return datasets.read_dataset(transactions_df.sparkSession, path)
