"""Model the flat history as a fact table with holder and merchant dimensions for analytics tools."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from cardsift.operators.joins import lookup_join
from cardsift.operators.running import with_exclusive_prefix_sum
from cardsift.sources import datasets, storage
from cardsift.sources.batches import BATCH_COLUMN, BatchDirectory
from cardsift.sources.workspace import tidying

HOLDER_COLUMNS = (
    "cc_num",
    "ssn",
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
)
# Join the smaller dimension first, because detecting skewed join keys rescans the join's input.
DIMENSIONS = {"merchant": ("merchant", "category"), "holder": HOLDER_COLUMNS}


class ReferentialIntegrityError(RuntimeError):
    """Raised when a fact row does not match exactly one row in a dimension."""


class StarSchema:
    """A star schema stored under `facts`, `holders` and `merchants`. Dimensions are append-only."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark = spark
        self._facts = storage.join(base_dir, "facts")
        self._dimensions = {
            name: BatchDirectory(spark, storage.join(base_dir, f"{name}s"))
            for name in DIMENSIONS
        }

    def publish(self, history: DataFrame) -> None:
        """Add new dimension members, rebuild the facts from `history` and check foreign keys.

        New members get surrogate keys in sorted order, starting after the current maximum. Keys
        are therefore unique, stable and independent of row order. The facts of a skewed holder or
        merchant are distributed across many tasks.
        """
        facts_df = history
        for name, columns in DIMENSIONS.items():
            with tidying():
                self._add_members(name, history)
            keys_df = self.dimension(name).select(
                f"{name}_key", _dimension_struct(name)
            )
            facts_df = lookup_join(
                facts_df.withColumn("member", _dimension_struct(name)),
                keys_df,
                ["member"],
            )
            facts_df = facts_df.drop("member", *columns)
        datasets.write_dataset(facts_df, self._facts)
        self.check()

    def dimension(self, name: str) -> DataFrame:
        return self._dimensions[name].read().drop(BATCH_COLUMN)

    def facts(self) -> DataFrame:
        return datasets.read_dataset(self._spark, self._facts)

    def flat(self) -> DataFrame:
        """Return the fact table denormalized by joining it to its dimensions."""
        joined_df = self.facts()
        for name in DIMENSIONS:
            joined_df = lookup_join(
                joined_df, self.dimension(name), [f"{name}_key"], "inner"
            )
        return joined_df

    def check(self) -> None:
        for name in DIMENSIONS:
            key_col = f"{name}_key"
            unique_keys_df = (
                self.dimension(name).groupBy(key_col).count().filter("count = 1")
            )
            if (
                not self.facts()
                .select(key_col)
                .distinct()
                .join(unique_keys_df, key_col, "left_anti")
                .isEmpty()
            ):
                raise ReferentialIntegrityError(
                    f"some facts do not find exactly one {name}"
                )

    def _add_members(self, name: str, history: DataFrame) -> None:
        table = self._dimensions[name]
        key_col = f"{name}_key"
        members_df = history.select(_dimension_struct(name)).distinct()
        max_key = 0
        if table.numbers():
            existing_df = self.dimension(name)
            members_df = members_df.join(
                existing_df.select(_dimension_struct(name)), "member", "left_anti"
            )
            max_key = existing_df.agg(F.max(key_col)).first()[0] or 0
        numbered_df = with_exclusive_prefix_sum(members_df, ["member"], lit(1), "place")
        if not table.numbers() or not numbered_df.isEmpty():
            surrogate_key = (col("place") + max_key + 1).alias(key_col)
            table.write(
                table.next_number(), numbered_df.select(surrogate_key, "member.*")
            )


def _dimension_struct(name: str) -> Column:
    """Pack a dimension's columns into a struct for exact, null-safe comparison."""
    return struct(*DIMENSIONS[name]).alias("member")
