"""Input table definitions. Each is a file or directory `<name>.parquet` in the data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardsift.layout import EXPORT_FIELDS
from cardsift.sources import storage

# Process a backlog in micro-batches of about this size to limit reprocessing after a restart.
BYTES_PER_BATCH = 256 * 2**30


@dataclass(frozen=True)
class Table:
    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return storage.join(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        self._require(spark, data_dir)
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a stream of its existing files, followed by newly added ones."""
        self._require(spark, data_dir)
        return (
            spark.readStream.schema(self.schema).option(
                "maxBytesPerTrigger", BYTES_PER_BATCH
            )
            # By default, Spark ignores files more than a week older than the newest file.
            .option("maxFileAge", "36500d")
            # A plain path must be a directory, whereas a glob can also match a single file.
            .parquet(storage.join(data_dir, f"{{{self.name}}}.parquet"))
        )

    def _require(self, spark: SparkSession, data_dir: str) -> None:
        if not storage.exists(spark, self.path(data_dir)):
            raise FileNotFoundError(f"no table at {self.path(data_dir)}")


def _text(*columns: str) -> str:
    return ", ".join(f"{name} string" for name in columns)


DELIVERIES = Table(
    "raw_transactions",
    f"source_file string, delivered_at timestamp, {_text(*EXPORT_FIELDS)}",
)
"""Raw transactions as strings, each with its source file and that file's arrival time."""

LANDING_LINES = Table("landing_lines", "file_name string, line_no bigint, line string")
"""Contents of a landing directory, with one row per line of each file."""

HISTORY = Table(
    "txn_history",
    "ssn string, cc_num string, first string, last string, gender string, street string, "
    "city string, state string, zip int, lat double, long double, city_pop int, job string, "
    "dob string, trans_num string, unix_time int, amt double, is_fraud int, merchant string, "
    "merch_lat double, merch_long double, trans_date_trans_time timestamp, category string",
)
"""Transaction history, with types cast and nulls filled. Outliers and duplicates are retained."""

PROVIDER_REPORTS = Table(
    "provider_reports",
    _text(
        "trans_num",
        "cc_num",
        "trans_date_trans_time",
        "category",
        "amt",
        "is_fraud",
        "merchant",
        "channel",
    ),
)
"""Online transactions as reported by an antifraud provider, with all columns as strings."""

LABEL_UPDATES = Table(
    "label_updates",
    "update_id bigint, trans_num string, is_fraud int, decided_at timestamp, "
    "received_at timestamp, origin string, note string",
)
"""Fraud label updates for stored transactions, with at-least-once delivery."""

CARD_STATUS_LOG = Table(
    "card_status_log",
    "event_id bigint, cc_num string, effective_at timestamp, status string, "
    "credit_limit double, previous_cc_num string",
)
"""The issuer's card status change log. Each row is effective until the card's next event."""

MERCHANT_REGISTRY = Table(
    "merchant_registry",
    "merchant_id bigint, merchant string, merchant_group string, onboarded_on date",
)
"""The issuer's registry of merchants and their parent groups."""

CARD_BILLING = Table(
    "card_billing", "billing_id bigint, cc_num string, billing_day int"
)
"""The day of the month on which each card's billing cycle starts. The latest valid value applies."""

ALL_TABLES = (
    DELIVERIES,
    LANDING_LINES,
    HISTORY,
    PROVIDER_REPORTS,
    LABEL_UPDATES,
    CARD_STATUS_LOG,
    MERCHANT_REGISTRY,
    CARD_BILLING,
)
