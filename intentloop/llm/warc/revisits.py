"""Replace duplicate payloads with revisit records, and resolve revisits back to their payloads.

Only headers are grouped by digest. Payloads are shuffled at most once, on a uniformly distributed
id, and skewed digests are salted.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intentloop.llm.warc.records import read_records, format_warc_date, write_records
from intentloop.operators.joins import join_summary, skew_join
from intentloop.scratch import materialize

# Below this payload size, a revisit record saves negligible space.
MIN_REVISIT_BYTES = 1000

_HTML_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def build_page_captures(pages_df: DataFrame, captured_at: datetime) -> DataFrame:
    """Convert `page_id`, `url` and `html` rows to UTF-8 HTTP responses; null HTML becomes empty."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    return pages_df.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.lit(format_warc_date(captured_at)).alias("date"),
        F.format_string(_HTML_HEAD, F.length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )


def deduplicate(
    captures_df: DataFrame, min_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Build a response or revisit record with a new header per capture, for `write_records`.

    Among captures with identical payloads of at least `min_bytes`, the one with the largest
    `page_id` becomes the response and the rest become revisits. Null ids sort lowest, and ties go
    to the larger record id. Rows with the same id, url, date and payload count as one capture, but
    each still produces an output row.
    """
    records_df = captures_df.select(
        "page_id",
        "url",
        "date",
        "http_head",
        "payload",
        F.sha1("payload").alias("payload_digest"),
    ).withColumn("record_id", _deterministic_record_id())
    headers_df = materialize(
        records_df.filter(F.length("payload") >= min_bytes).drop("payload")
    )
    originals_df = headers_df.groupBy("payload_digest").agg(
        F.max(F.struct("page_id", "record_id", "url", "date")).alias("original"),
        F.count("*").alias("copies"),
    )
    duplicates_df = join_summary(
        headers_df, originals_df.filter("copies > 1"), ["payload_digest"]
    )
    reference_fields = ("record_id", "url", "date")
    reference_cols = [
        F.col("original")[name].alias(f"original_{name}") for name in reference_fields
    ]
    revisits_df = materialize(
        duplicates_df.filter("record_id != original.record_id").select(
            *headers_df.columns, *reference_cols
        )
    )
    responses_df = records_df.join(
        revisits_df.select("record_id"), "record_id", "left_anti"
    )
    return responses_df.withColumn("record_type", F.lit("response")).unionByName(
        revisits_df.withColumn("record_type", F.lit("revisit")),
        allowMissingColumns=True,
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Fill each revisit's `payload_bytes` (and `payload`, if present) from its original response.

    The original is the response with the same digest and the largest page id, which is added as
    `refers_to`. Revisits with no matching response keep a null size and payload.
    """
    records_df = materialize(records_df.drop("refers_to"))
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records_df.columns
    ]
    responses_df = records_df.filter("record_type = 'response'")
    revisits_df = records_df.filter("record_type = 'revisit'").drop(*payload_cols)
    revisit_digests_df = materialize(revisits_df.select("payload_digest").distinct())
    originals_df = (
        responses_df.groupBy("payload_digest")
        .agg(
            F.max("page_id").alias("refers_to"),
            *(F.first(name).alias(name) for name in payload_cols),
        )
        .join(revisit_digests_df, "payload_digest", "left_semi")
    )
    resolved_df = skew_join(revisits_df, originals_df, ["payload_digest"], "left")
    return responses_df.unionByName(resolved_df, allowMissingColumns=True)


def rewrite_archives(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    min_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Merge and deduplicate all archives under `source_path` into the new directory `target_path`.

    Unresolved revisits are passed through unchanged.
    """
    records_df = resolve_revisits(read_records(spark, source_path))
    deduped_df = deduplicate(records_df.filter("payload IS NOT NULL"), min_bytes)
    unresolved_df = records_df.filter("payload IS NULL").select(*deduped_df.columns)
    write_records(deduped_df.unionByName(unresolved_df), target_path)


def _deterministic_record_id() -> Column:
    """Build a name-based UUID, so that task retries write the same ids."""
    key_hash = F.md5(F.to_json(F.struct("page_id", "url", "date", "payload_digest")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(key_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
