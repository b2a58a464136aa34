"""Archive web pages as WARC records, deduplicating large payloads, and read back their metadata."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    map_from_arrays,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    struct,
    substring_index,
    when,
)

from cardsift.llm.expressions import text_or_empty
from cardsift.llm.warc.source import WarcSource, path_options, read_warc, register
from cardsift.sources.workspace import materialize, release_materialized

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
PLACEHOLDER_URL = "about:blank"


def archive_pages(
    pages_df: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 1000,
    fetched_at: datetime | None = None,
    **options: int | bool,
) -> None:
    """Append one WARC record per row to `archive_dir`, with the UTF-8 `html` as its payload.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is written as a response, and the others as revisits that refer to it. Rows that share that
    id are also written as responses.

    Null html becomes an empty payload, a null url becomes `about:blank`, and a null id omits the
    `Page-ID` header. Other columns are ignored. Pages and urls are never truncated, and an empty
    DataFrame produces an empty directory. `options` are passed to the data source.
    """
    spark = pages_df.sparkSession
    date = lit(
        f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = text_or_empty("html").cast("binary")
    page = struct("page_id", coalesce("url", lit(PLACEHOLDER_URL)).alias("url"))
    hashed_df = pages_df.select(
        page.alias("page"), payload.alias("payload"), sha1(payload).alias("sha1")
    )
    payload_size = octet_length("payload")
    by_digest = hashed_df.filter(payload_size >= min_revisit_bytes).groupBy("sha1")
    originals_df = by_digest.agg(
        F.max("page").alias("original"), count("*").alias("copies")
    )
    originals_df = materialize(originals_df.filter("copies > 1").drop("copies"))

    page_id = col("page.page_id")
    original_id = col("original.page_id")
    is_revisit = original_id.isNotNull() & ~page_id.eqNullSafe(original_id)
    revisit_headers = {
        "WARC-Profile": lit(REVISIT_PROFILE),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original_id.cast("string"),
    }
    headers = {"Page-ID": page_id.cast("string")}
    records_df = hashed_df.join(originals_df, "sha1", "left").select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(col("page"), date).alias("record_id"),
        date.alias("date"),
        col("page.url").alias("target_uri"),
        lit("application/http; msgtype=response").alias("content_type"),
        concat(lit("sha1:"), "sha1").alias("payload_digest"),
        when(is_revisit, _record_id(col("original"), date)).alias("refers_to"),
        when(is_revisit, _as_map(headers | revisit_headers))
        .otherwise(_as_map(headers))
        .alias("headers"),
        format_string(HTTP_HEADER_TEMPLATE, payload_size).alias("http_head"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    register(spark)
    writer = (
        records_df.write.format(WarcSource.name()).mode("append").options(**options)
    )
    writer.save(**path_options(spark, archive_dir))
    release_materialized(originals_df)


def read_archived_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the page, payload size, SHA-1 and revisit target of each `archive_pages` record.

    For responses, the size and digest are computed from the stored payload. Revisits have no
    payload, so both values are taken from their headers.
    """
    columns = (
        "record_type",
        "target_uri",
        "payload_digest",
        "headers",
        "http_headers",
        "payload",
    )
    records_df = read_warc(spark, archive_dir, columns).filter(
        col("record_type").isin("response", "revisit")
    )
    is_response = col("record_type") == "response"
    declared_size = col("http_headers")["content-length"].try_cast("bigint")
    declared_digest = substring_index("payload_digest", ":", -1)
    payload_size = when(is_response, octet_length("payload")).otherwise(declared_size)
    return records_df.select(
        col("headers")["page-id"].cast("bigint").alias("page_id"),
        payload_size.alias("payload_bytes"),
        when(is_response, sha1("payload"))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        "record_type",
        col("headers")["refers-to-page-id"].cast("bigint").alias("refers_to"),
        col("target_uri").alias("url"),
    )


def _as_map(values: dict[str, Column]) -> Column:
    return map_from_arrays(lit(list(values)), array(*values.values()))


def _record_id(page: Column, date: Column) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id without a lookup."""
    digest = md5(
        concat_ws(" ", page["page_id"].cast("string"), page["url"], "sha1", date)
    )
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
