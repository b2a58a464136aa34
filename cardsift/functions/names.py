"""Normalize merchant names for matching across source systems."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lower, pandas_udf, regexp_replace, trim
from pyspark.sql.types import StringType


def comparable_name(name: Column) -> Column:
    """Normalize a name to Unicode NFC, lowercase and trim it, and collapse repeated spaces.

    Spark has no built-in Unicode normalization, so that step runs in a pandas UDF. Aggregate by
    name first to limit its cost.
    """

    @pandas_udf(StringType())
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return regexp_replace(trim(lower(normalize_nfc(name))), " +", " ")
