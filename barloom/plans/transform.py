"""Jobs that run the full transformation on the raw feed or on JSON payloads."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from barloom.config import DEFAULT_CONFIG, TransformConfig
from barloom.errors import NoValidRecordsError
from barloom.operators import payloads
from barloom.operators.cleaning import clean
from barloom.operators.extraction import extract_records, find_missing_tickers
from barloom.operators.feed import Feed
from barloom.operators.indicators import INDICATOR_COLUMNS
from barloom.operators.peer_groups import PEER_COLUMNS
from barloom.operators.periods import DEFAULT_PERIOD
from barloom.operators.requests import (
    create_request,
    summarize_request_outcomes,
    build_work_items,
)
from barloom.operators.risk import RISK_COLUMNS
from barloom.operators.transform import (
    METRIC_COLUMNS,
    transform_batches,
    transform_documents,
    transform_feed,
    with_metadata,
)
from barloom.plans.readers import read_feed, read_vendor_tables
from barloom.scaling.concurrency import run_concurrently
from barloom.scaling.scratch import checkpoint, stage
from barloom.sources.files import escape_glob
from barloom.sources.inputs import read_table, ensure_min_parallelism
from barloom.sources.outputs import Output
from barloom.sources.schemas import PRICES

# Alternative configuration: longer moving average windows, a shorter RSI period and no sector analysis.
TREND_CONFIG = TransformConfig(
    sector_analysis=False,
    short_period=10,
    long_period=50,
    volatility_window=20,
    rsi_period=9,
)

NO_VALID_RECORDS = "No valid records after cleaning"

# The subset of the JSON export schema that downstream services depend on.
EXPORT_SCHEMA = (
    "record_id bigint, ticker string, bar_date string, close_price double, volume bigint, dividend double, "
    "industry string, sector string, market_cap bigint, trailing_pe double, daily_return double, ma_7 double, "
    "rsi_14 double, sharpe_ratio double"
)

# About 1 GB of uncompressed JSON.
MAX_UNCOMPRESSED_RECORDS = 1_000_000

_DOCUMENT_RESULT_COLUMNS = ["ticker", "bar_time", "close_price", *METRIC_COLUMNS]


def transform_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: TransformConfig = DEFAULT_CONFIG,
    fail_if_empty: bool = False,
) -> DataFrame:
    """Clean the raw feed, enrich each valid record with all metrics and write the result as a table.

    The report contains the record counts and the configuration. If no record is valid it also contains an error,
    which is raised as ``NoValidRecordsError`` when ``fail_if_empty`` is set.
    """
    output = Output(spark, output_dir, "transform_records")
    feed = read_feed(spark, data_dir)
    records = output.publish("enriched", with_metadata(transform_feed(feed, config)))
    # Neither count rescans the data: the first comes from hot key detection, the second from the Parquet footers.
    received = feed.hot_tickers.all_rows
    processed = records.count()
    error = None if processed else NO_VALID_RECORDS
    output.report(
        records_processed=processed,
        records_cleaned=received - processed,
        error=error,
        config=asdict(config),
    )
    if error and fail_if_empty:
        raise NoValidRecordsError(error)
    return records


def transform_with_config(
    spark: SparkSession,
    data_dir: str,
    config: TransformConfig = TREND_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the configuration-dependent metrics, for experimenting with other windows and phases.

    Only a report of the active configuration is written.
    """
    Output(spark, output_dir, "transform_with_config").report(config=asdict(config))
    return transform_feed(read_feed(spark, data_dir), config).selectExpr(
        "record_id",
        "ticker",
        "bar_time",
        "daily_return",
        *INDICATOR_COLUMNS,
        *PEER_COLUMNS,
        *RISK_COLUMNS,
    )


def transform_tickers(
    spark: SparkSession,
    data_dir: str,
    tickers: str,
    period: str = DEFAULT_PERIOD,
    config: TransformConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Extract the comma-separated ``tickers`` as of now and transform them as one batch, without writing output.

    Tickers without data are skipped. Raises ``NoValidRecordsError`` if no ticker has a valid bar.
    """
    work_items = checkpoint(
        build_work_items(create_request(spark, tickers.upper(), period))
    )
    records = extract_records(
        work_items, *read_vendor_tables(spark, data_dir, work_items)
    )
    feed = Feed(checkpoint(records.withColumnRenamed("quote_id", "record_id")))
    if not feed.count_up_to(1):
        raise NoValidRecordsError(NO_VALID_RECORDS)
    return with_metadata(transform_feed(feed, config))


def transform_requested_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: TransformConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Extract and enrich the bars for every logged request, as ``transform_tickers`` does for a single request.

    Each request is one batch, so peer comparisons use only its tickers. Writes ``enriched``, with the batch ids,
    and one row per request to ``outcomes``. A request without tickers, data or valid bars does not block the others.
    """
    output = Output(spark, output_dir, "transform_requested_batches")
    requests = read_table(spark, data_dir, "load_requests")
    work_items = checkpoint(build_work_items(requests))
    history, profiles = read_vendor_tables(spark, data_dir, work_items)
    tiebreakers = ["list_position", "quote_id"]
    bars = stage(
        clean(
            extract_records(work_items, history, profiles),
            ("request_id", "batch_id", *tiebreakers),
        )
    )
    enriched = output.publish(
        "enriched", transform_batches(bars, "request_id", tiebreakers, config)
    )
    output.publish(
        "outcomes",
        summarize_request_outcomes(
            requests, work_items, find_missing_tickers(work_items, history), enriched
        ),
    )
    bar_columns = ["ticker", "bar_time", "close_price", "sector", "industry"]
    return enriched.select("request_id", *tiebreakers, *bar_columns, *METRIC_COLUMNS)


def transform_json_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: TransformConfig = DEFAULT_CONFIG,
    plain_up_to: int = MAX_UNCOMPRESSED_RECORDS,
) -> DataFrame:
    """Export the enriched records as standard JSON Lines for non-Spark consumers.

    Every run writes a new directory. The export is read back in ``FAILFAST`` mode to validate it.
    The JSON is about 40 times the size of the Parquet feed, so a feed of more than ``plain_up_to`` records
    is exported as ``.json.gz`` files. Set it to 0 to compress every non-empty export.
    """
    feed = read_feed(spark, data_dir)
    records = with_metadata(transform_feed(feed, config))
    compressed = feed.hot_tickers.all_rows > plain_up_to
    output = Output(spark, output_dir, "transform_json_export")
    export_dir = output.export_json(
        "export", records.withColumnRenamed("bar_time", "bar_date"), compressed
    )
    output.report(exported_to=export_dir, compressed=compressed)
    return spark.read.json(
        escape_glob(export_dir),
        EXPORT_SCHEMA,
        mode="FAILFAST",
        allowNonNumericNumbers=False,
    )


def clean_posted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid bars from client POST bodies, where numbers may be strings and keys may be missing.

    One row per valid array element, with its position in the body. Invalid input is dropped without failing the job.
    """
    return payloads.clean_records(
        _read_posted_records(spark, data_dir), ("post_id", "record_no")
    ).selectExpr(
        "post_id",
        "record_no",
        "ticker",
        "bar_time",
        *PRICES,
        "volume",
        "dividend",
        "industry",
        "sector",
        "market_cap",
        "average_volume",
        "trailing_pe",
        "forward_pe",
    )


def posted_body_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each POST body's outcome: success with valid and dropped record counts, or the rejection reason."""
    return payloads.summarize_posts(_read_posted_records(spark, data_dir))


def transform_posted_bodies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: TransformConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Enrich the bars of each client POST body as an independent batch.

    One client's data never affects another's results. Writes ``enriched`` and one row per body to ``outcomes``.
    """
    output = Output(spark, output_dir, "transform_posted_bodies")
    records = checkpoint(_read_posted_records(spark, data_dir))
    bars = payloads.clean_records(records, ("post_id", "record_no"))
    enriched, _ = run_concurrently(
        spark,
        lambda: output.publish(
            "enriched", transform_documents(bars, "post_id", config)
        ),
        lambda: output.publish("outcomes", payloads.summarize_posts(records)),
    )
    return enriched.selectExpr("post_id", "record_no", *_DOCUMENT_RESULT_COLUMNS)


def flatten_extract_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the records in stored extract responses into a typed table, for auditing what was sent.

    Records are numbered in document order and not validated. Values of the wrong JSON type become null.
    """
    return payloads.parse_records_strict(
        payloads.explode_response_elements(_read_parsed_responses(spark, data_dir))
    )


def extract_response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each extract response could be parsed, and how many of its tickers had data."""
    return payloads.summarize_responses(_read_parsed_responses(spark, data_dir))


def transform_extract_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: TransformConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Enrich the bars of each extract response as an independent batch.

    Error entries are skipped. Writes ``enriched`` and one row per response to ``outcomes``.
    """
    output = Output(spark, output_dir, "transform_extract_batches")
    responses = checkpoint(_read_parsed_responses(spark, data_dir))
    id_columns = ("response_id", "record_no", "batch_id")
    bars = payloads.clean_records(
        payloads.parse_records_lenient(payloads.explode_response_elements(responses)),
        id_columns,
    )
    enriched = output.publish(
        "enriched", transform_documents(bars, "response_id", config)
    )
    output.publish("outcomes", payloads.summarize_transformations(responses, enriched))
    return enriched.selectExpr(*id_columns, *_DOCUMENT_RESULT_COLUMNS)


def _read_posted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = ensure_min_parallelism(
        read_table(spark, data_dir, "transform_posts"), "post_id"
    )
    return payloads.parse_records_lenient(
        payloads.explode_post_elements(payloads.parse_posts(posts))
    )


def _read_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.parse_responses(
        ensure_min_parallelism(
            read_table(spark, data_dir, "extract_responses"), "response_id"
        )
    )
