"""Apply corrections to stored transactions: restated rows and late-arriving label updates.

Each run writes only the changed rows, as a layer on top of the stored table. Commits are atomic:
readers see the table either before or after the run, never a partial update.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct, when

from cardsift.config import Rules, Schema
from cardsift.operators.cleaning import prepare_usable_rows
from cardsift.operators.joins import lookup_join
from cardsift.operators.ranking import top_per_group
from cardsift.sources import datasets
from cardsift.sources.layered import LayeredTable
from cardsift.sources.workspace import checkpoint, materialize, release_materialized

# Deduplication keeps the delivered version of a transaction that ranks highest by these columns.
PRECEDENCE_COLUMNS = ("delivered_at", "amt", "is_fraud", "cc_num")


def merge_deliveries_by_id(
    existing_df: DataFrame, deliveries_df: DataFrame, rules: Rules, schema: Schema
) -> DataFrame:
    """Merge deliveries into existing rows on `trans_num`, recording each row's outcome in `action`.

    The highest-ranked version replaces all existing rows with its ID ('updated') or is 'inserted';
    other rows are 'kept'. Upserted rows retain their `delivered_at`, so an older delivery that
    arrives late does not overwrite a newer one.
    """
    existing_df = _with_null_delivered_at(existing_df.drop("action"))
    upserts_df = materialize(
        _select_rows_to_upsert(existing_df, deliveries_df, rules, schema)
    )
    updated_ids_df = upserts_df.filter(col("action") == "updated").select("trans_num")
    unchanged_df = lookup_join(existing_df, updated_ids_df, ["trans_num"], "left_anti")
    return unchanged_df.select(
        *existing_df.columns, lit("kept").alias("action")
    ).unionByName(upserts_df)


def upsert(
    history_df: DataFrame,
    deliveries_df: DataFrame,
    table_path: str,
    rules: Rules,
    schema: Schema,
) -> DataFrame:
    """Upsert deliveries into the table at `table_path` and return its contents.

    A missing table is initialized from `history_df`. `action` records what this run did to each row.
    """
    table = LayeredTable(history_df.sparkSession, table_path, "trans_num")
    run_id = lit(table.dataset.next_number())
    if table.exists():
        ids_df = _ids(deliveries_df)
        existing_df = table.read(ids_df).drop("action", "run")
        table.replace(
            _select_rows_to_upsert(
                existing_df, deliveries_df, rules, schema
            ).withColumn("run", run_id)
        )
        release_materialized(ids_df)
    else:
        table.start(
            merge_deliveries_by_id(history_df, deliveries_df, rules, schema).withColumn(
                "run", run_id
            )
        )
    action = when(col("run") == run_id, col("action")).otherwise("kept")
    return table.read().withColumn("action", action).drop("run")


def filter_valid_label_updates(updates_df: DataFrame) -> DataFrame:
    """Return the updates with a non-null transaction ID and label."""
    return updates_df.dropna(subset=["trans_num", "is_fraud"])


def get_latest_label_updates(updates_df: DataFrame) -> DataFrame:
    """Return each transaction's latest `update_id` and `new_label` by decision time, not arrival."""
    latest_update = F.max(
        struct("decided_at", "update_id", col("is_fraud").alias("new_label"))
    )
    return (
        filter_valid_label_updates(updates_df)
        .groupBy("trans_num")
        .agg(latest_update.alias("verdict"))
        .select("trans_num", "verdict.*")
    )


def upsert_label_updates(table: LayeredTable, updates_df: DataFrame) -> None:
    """Upsert label updates into a table that stores the output of `get_latest_label_updates`."""
    if not table.exists():
        table.start(get_latest_label_updates(updates_df))
        return
    incoming_df = materialize(get_latest_label_updates(updates_df))
    sort_key = struct("decided_at", "update_id")
    existing_df = table.read(incoming_df.select("trans_num")).select(
        "trans_num", sort_key.alias("known")
    )
    is_newer = col("known").isNull() | (sort_key > col("known"))
    table.replace(
        incoming_df.join(existing_df, "trans_num", "left")
        .filter(is_newer)
        .drop("known")
    )
    release_materialized(incoming_df)


def relabel(df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Apply the latest label update to each row, unless the row already has a newer one.

    The original label is preserved in `previous_is_fraud`. `update_id` and `decided_at` identify
    the applied update, if any.
    """
    if "update_id" not in df.columns:
        initial_audit_cols = {
            "previous_is_fraud": col("is_fraud"),
            "update_id": lit(None).cast("bigint"),
            "decided_at": lit(None).cast("timestamp"),
        }
        df = df.withColumns(initial_audit_cols)
    return _apply_newer_labels(_join_label_updates(df, updates_df)).select(df.columns)


def find_unmatched_label_updates(
    history_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Return the distinct label updates that match no stored transaction."""
    valid_updates_df = filter_valid_label_updates(updates_df)
    # Anti-joining distinct IDs first avoids skewed join keys and usually yields a tiny lookup table.
    update_ids_df, existing_ids_df = (
        df.select("trans_num").distinct() for df in (valid_updates_df, history_df)
    )
    unmatched_ids_df = checkpoint(
        update_ids_df.join(existing_ids_df, "trans_num", "left_anti")
    )
    return lookup_join(
        valid_updates_df, unmatched_ids_df, ["trans_num"], "left_semi"
    ).distinct()


def merge_label_updates(
    history_df: DataFrame, updates_df: DataFrame, table_path: str, unmatched_path: str
) -> DataFrame:
    """Apply label updates to the table at `table_path` and return its contents.

    A missing table is initialized from `history_df`. Updates that match no row are written to
    `unmatched_path` and should be resubmitted later.
    """
    table = LayeredTable(history_df.sparkSession, table_path, "trans_num")
    if table.exists():
        ids_df = _ids(filter_valid_label_updates(updates_df))
        matched_df = materialize(table.read(ids_df))
        datasets.write_dataset(
            find_unmatched_label_updates(matched_df, updates_df), unmatched_path
        )
        stale_df = _join_label_updates(matched_df, updates_df).filter(
            _is_newer_update()
        )
        table.replace(_apply_newer_labels(stale_df).select(matched_df.columns))
        release_materialized(ids_df, matched_df)
    else:
        datasets.write_dataset(
            find_unmatched_label_updates(history_df, updates_df), unmatched_path
        )
        table.start(relabel(history_df, updates_df))
    return table.read()


def _ids(df: DataFrame) -> DataFrame:
    return materialize(df.select("trans_num").dropna().distinct())


def _with_null_delivered_at(df: DataFrame) -> DataFrame:
    if "delivered_at" in df.columns:
        return df
    return df.withColumn("delivered_at", lit(None).cast("timestamp"))


def _select_rows_to_upsert(
    existing_df: DataFrame, deliveries_df: DataFrame, rules: Rules, schema: Schema
) -> DataFrame:
    """Return each ID's highest-ranked delivered row and its `action`, unless a newer row is stored."""
    has_id = col("trans_num").isNotNull()
    incoming_df = (
        prepare_usable_rows(deliveries_df, schema, rules)
        .filter(has_id)
        .select(existing_df.columns)
    )
    # Break ties in PRECEDENCE_COLUMNS with the remaining columns so the result is deterministic.
    sort_cols = [
        *PRECEDENCE_COLUMNS,
        *(name for name in existing_df.columns if name not in PRECEDENCE_COLUMNS),
    ]
    deduped_df = top_per_group(
        incoming_df, ["trans_num"], [desc(name) for name in sort_cols], 1
    )
    existing_ids_df = (
        existing_df.filter(has_id)
        .groupBy("trans_num")
        .agg(F.max("delivered_at").alias("stored_at"), lit("updated").alias("action"))
    )
    return (
        deduped_df.join(existing_ids_df, "trans_num", "left")
        .filter(col("stored_at").isNull() | (col("stored_at") <= col("delivered_at")))
        .select(
            *existing_df.columns, coalesce("action", lit("inserted")).alias("action")
        )
    )


def _apply_newer_labels(df: DataFrame) -> DataFrame:
    column_to_field = {
        "is_fraud": "new_label",
        "update_id": "update_id",
        "decided_at": "decided_at",
    }
    updated_cols = {
        name: when(_is_newer_update(), col("verdict")[field]).otherwise(col(name))
        for name, field in column_to_field.items()
    }
    return df.withColumns(updated_cols)


def _join_label_updates(df: DataFrame, updates_df: DataFrame) -> DataFrame:
    label_update = struct("decided_at", "update_id", "new_label").alias("verdict")
    latest_updates_df = checkpoint(
        get_latest_label_updates(updates_df).select("trans_num", label_update)
    )
    return lookup_join(df, latest_updates_df, ["trans_num"])


def _is_newer_update() -> Column:
    incoming_sort_key = struct(col("verdict.decided_at"), col("verdict.update_id"))
    return col("verdict").isNotNull() & (
        incoming_sort_key > struct("decided_at", "update_id")
    )
