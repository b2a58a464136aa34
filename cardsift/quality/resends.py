"""Reports on redelivery: fields that senders restate and invalid records they never correct."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, struct

from cardsift.config import Rules, Schema
from cardsift.functions.parsing import column
from cardsift.layout import INGESTION_COLUMNS
from cardsift.operators import cleaning
from cardsift.operators.conform import cast_to_schema, nullify_empty_strings
from cardsift.operators.joins import lookup_join
from cardsift.sources.workspace import checkpoint


def find_resend_candidates(
    raw_df: DataFrame, rules: Rules, schema: Schema
) -> DataFrame:
    """Return the transactions with no complete record, which the sender should be asked to resend.

    Each row has the number of `attempts` and the source file and delivery time of the first one.
    """
    typed_df = cast_to_schema(raw_df, schema).dropna(subset=["trans_num"])
    is_incomplete = cleaning.is_incomplete(typed_df, rules.critical)
    first_delivery = F.min(struct("delivered_at", "source_file"))
    rejected_df = checkpoint(
        typed_df.filter(is_incomplete)
        .groupBy("trans_num")
        .agg(
            count("*").alias("attempts"),
            first_delivery["source_file"].alias("first_file"),
            first_delivery["delivered_at"].alias("first_delivered_at"),
        )
    )
    valid_ids_df = typed_df.filter(~is_incomplete).select("trans_num")
    repaired_ids_df = lookup_join(
        valid_ids_df, rejected_df.select("trans_num"), ["trans_num"], "left_semi"
    )
    return rejected_df.join(repaired_ids_df.distinct(), "trans_num", "left_anti")


def restated_fields(raw_df: DataFrame) -> DataFrame:
    """Count, per field, the duplicate ids with conflicting values and those null in only some rows.

    This shows which fields senders correct later, and therefore which ones a load must be able to
    update. Fields that were never restated are omitted.
    """
    df = nullify_empty_strings(raw_df.drop(*INGESTION_COLUMNS)).dropna(
        subset=["trans_num"]
    )
    # Duplicate ids are rare, so find them first and unpivot only their rows.
    duplicate_ids_df = checkpoint(
        df.groupBy("trans_num").count().filter("count > 1").drop("count")
    )
    value_cols = [column(name) for name in df.columns if name != "trans_num"]
    value = col("value")
    return (
        lookup_join(df, duplicate_ids_df, ["trans_num"], "left_semi")
        .distinct()
        .unpivot("trans_num", value_cols, "column_name", "value")
        .groupBy("trans_num", "column_name")
        .agg(
            (F.min(value) != F.max(value)).alias("changed"),
            (bool_or(value.isNull()) & bool_or(value.isNotNull())).alias("has_gap"),
        )
        .filter("changed OR has_gap")
        .groupBy("column_name")
        .agg(
            count_if("changed").alias("ids_changed"),
            count_if("has_gap").alias("ids_with_gap"),
        )
    )
