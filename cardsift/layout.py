"""Column names and placeholder values shared by all jobs."""

# Fields of a raw export file, in header order.
EXPORT_FIELDS = (
    "ssn",
    "cc_num",
    "first",
    "last",
    "gender",
    "street",
    "city",
    "state",
    "zip",
    "lat",
    "long",
    "city_pop",
    "job",
    "dob",
    "acct_num",
    "profile",
    "trans_num",
    "trans_date",
    "trans_time",
    "unix_time",
    "category",
    "amt",
    "is_fraud",
    "merchant",
    "merch_lat",
    "merch_long",
)

# The event time column, and the two export fields that are joined with a space to build it.
EVENT_TIME_COL = "trans_date_trans_time"
TIME_PART_COLUMNS = ("trans_date", "trans_time")

# Columns used only by the issuer or within a job; never published.
INTERNAL_COLUMNS = ("acct_num", "profile", "time_diff")

# Ingestion metadata columns, which are not part of the transaction itself.
INGESTION_COLUMNS = ("source_file", "delivered_at")

# Placeholders for unknown values in stored transactions. Consumers match on these exactly.
UNKNOWN_MERCHANT = "Desconhecido"
UNKNOWN_PLACE = "Não informado"
UNKNOWN_CATEGORY = "desconhecido"
UNKNOWN_COORDINATE = 0.0
UNKNOWN_WEEKDAY = "Unknown"
