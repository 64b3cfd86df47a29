"""Idempotent ingestion of extract responses, deduplicated by batch id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators import payloads
from barloom.scaling.concurrency import run_concurrently
from barloom.scaling.joins import broadcast_if_small
from barloom.scaling.scratch import checkpoint
from barloom.sources.inputs import ensure_min_parallelism
from barloom.sources.outputs import Output
from barloom.sources.schemas import PRICES, to_ddl
from barloom.sources.tables import Table
from barloom.streaming.runner import ON_DEMAND, Schedule, run_in_order

_LANDING_SCHEMA = (
    "response_id bigint, record_no int, batch_id string, entry_name string, ticker string, bar_date string, "
    f"{to_ddl(dict.fromkeys(PRICES, 'double'))}, volume bigint, dividend double, sector string, market_cap bigint"
)


def stream_extract_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = ON_DEMAND,
) -> DataFrame:
    """Ingest extract responses into the landing table, skipping batch ids that were already ingested.

    This makes sender retries safe. Invalid response bodies and per-ticker errors go to the ``problems`` table.
    """
    output = Output(spark, output_dir, "stream_extract_ingest")
    run_in_order(
        data_dir, "extract_responses", "response_id", ingest_batch, output, schedule
    )
    landing_df = get_landing_table(output).read()
    return landing_df.selectExpr(
        "response_id",
        "record_no",
        "batch_id",
        "ticker",
        "bar_date",
        "close_price",
        "volume",
    )


def get_landing_table(output: Output) -> Table:
    """Return the table of records from accepted responses."""
    return Table(output.spark, output.path("landing"), _LANDING_SCHEMA)


def get_error_table(output: Output) -> Table:
    """Return the table of invalid response bodies (stored in full) and per-ticker errors."""
    schema = "response_id bigint, problem string, entry_name string, detail string"
    return Table(output.spark, output.path("problems"), schema)


def ingest_batch(responses: DataFrame, batch_no: str, output: Output) -> None:
    """Ingest one micro-batch. Batch ids are recorded last, so a replay accepts the same responses."""
    accepted_batches_table = Table(
        output.spark,
        output.path("accepted_batches"),
        "batch_id string, response_id bigint",
    )
    landing_table = get_landing_table(output)
    error_table = get_error_table(output)
    idempotency_key = f"batch{batch_no}"
    parsed_df = checkpoint(
        payloads.parse_responses(ensure_min_parallelism(responses, "response_id"))
    )
    valid_df = parsed_df.filter("status = 'ok'")

    # Deduplicate on the ids alone to avoid shuffling the records.
    with_batch_id_df = valid_df.filter("batch_id IS NOT NULL")
    candidate_ids = checkpoint(
        with_batch_id_df.groupBy("batch_id").agg(
            F.min("response_id").alias("response_id")
        )
    )
    existing_ids = accepted_batches_table.read().join(
        broadcast_if_small(candidate_ids), "batch_id", "left_semi"
    )
    new_ids = checkpoint(candidate_ids.join(existing_ids, "batch_id", "left_anti"))
    accepted_df = valid_df.join(broadcast_if_small(new_ids), "response_id", "left_semi")
    records = payloads.parse_records_strict(
        payloads.explode_response_elements(
            accepted_df.union(valid_df.filter("batch_id IS NULL"))
        )
    )
    run_concurrently(
        output.spark,
        lambda: landing_table.append(records, once_as=idempotency_key),
        lambda: error_table.append(
            payloads.extract_response_errors(parsed_df), once_as=idempotency_key
        ),
    )
    accepted_batches_table.append(new_ids, once_as=idempotency_key)
    for table in (landing_table, accepted_batches_table, error_table):
        table.compact()
