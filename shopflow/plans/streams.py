"""Streaming jobs over a stored log: ``job(spark, data_dir, ...) -> DataFrame``.

Each job replays ``<data_dir>/<table>.parquet`` as a file stream, in several
micro-batches by time of arrival, runs the streaming query until everything
available is consumed, and returns the table the stream maintains. Run
folders (checkpoints and output tables) are fresh folders under the shared
checkpoint folder. On a live deployment the same classes take a Kafka or
socket stream instead (see :mod:`shopflow.sources.streams`).
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import ads, billing
from shopflow.operators.blacklist import arrival_window_trend, blacklist_effect_daily as _effect
from shopflow.schemas import TABLES
from shopflow.session import new_run_folder, use_utc
from shopflow.sources import sinks
from shopflow.sources.tables import read_table
from shopflow.streaming.ad_stream import REPORTS, SCHEMAS, AdStream
from shopflow.streaming.city_totals import WatermarkedCityTotals
from shopflow.streaming.ingest import AdLogIngest
from shopflow.streaming.order_watch import OrderWatch
from shopflow.streaming.token_stream import TokenStream

AVAILABLE_NOW = {"availableNow": True}


#: Micro-batches that a stored log is replayed in, at least, and the rows in one, about, if there are more.
SLICES = 4
SLICE_ROWS = 25_000_000
#: The rows in one file of a slice, at most; the files of a micro-batch are read side by side.
FILE_ROWS = 250_000


def slice_log(stored: DataFrame, folder: str, time: str = "arrival_ts") -> int:
    """Write ``stored`` to ``<folder>/slice=0``, ``slice=1``, ... in order of ``time``; returns the number of slices.

    Each task writes its part of the log to the slices that it falls in, in files of at most
    :data:`FILE_ROWS` rows, so nothing is shuffled. Rows without a time come last.
    """
    ms, rows = F.unix_millis(time), stored.count()
    slices = max(SLICES, -(-rows // SLICE_ROWS))
    cuts = stored.select(ms.alias("ms")).approxQuantile("ms", [i / slices for i in range(1, slices)], 0.1 / slices)
    cuts = sorted({int(cut) for cut in cuts})
    place = F.coalesce(sum(((ms >= cut).cast("int") for cut in cuts), F.lit(0)), F.lit(len(cuts)))
    files = stored.withColumn("slice", place).write.option("maxRecordsPerFile", FILE_ROWS)
    # hardly any value of a log comes twice
    files = files.option("parquet.enable.dictionary", "false").partitionBy("slice")
    with sinks.fast_files(stored.sparkSession):
        files.parquet(folder)
    return len(cuts) + 1


def replay(
    spark: SparkSession, data_dir: str, table: str, start: Callable[[DataFrame, dict], object], time: str = "arrival_ts"
) -> None:
    """Stream ``<data_dir>/<table>.parquet`` through ``start(messages, trigger)``, one slice of ``time`` after the other.

    ``start`` returns one streaming query or a list of them. For each slice they go on from their checkpoint and take
    the whole slice as one micro-batch, as if it had arrived since they were stopped.
    """
    folder = new_run_folder(spark, f"{table}_slices")
    for i in range(slice_log(read_table(spark, data_dir, table), folder, time)):
        # as a pattern, the path may also stand for a slice without rows
        arrived = spark.readStream.schema(TABLES[table]).parquet(f"{folder}/slice={{{i}}}")
        queries = start(arrived, AVAILABLE_NOW)
        for query in queries if isinstance(queries, list) else [queries]:
            _run(query)


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def run_ad_stream(
    spark: SparkSession,
    data_dir: str,
    threshold: int = ads.DEFAULT_THRESHOLD,
    reports: Collection[str] = REPORTS,
    edited: bool = False,
) -> AdStream:
    """Consume the whole ad log through the ad stream; returns it for reading its tables.

    With ``edited``, the blacklist also follows the table ``ban_changes``, read again for every micro-batch.
    """
    use_utc(spark)
    stream = AdStream(
        spark,
        new_run_folder(spark, "ad_stream"),
        read_table(spark, data_dir, "ad_blacklist"),
        threshold,
        reports=reports,
        changes=(lambda: read_table(spark, data_dir, "ban_changes")) if edited else None,
    )
    replay(spark, data_dir, "ad_log", stream.start)
    return stream


def ad_click_stream(spark: SparkSession, data_dir: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    """Admitted clicks of the ad stream (blacklist applied batch by batch)."""
    return run_ad_stream(spark, data_dir, threshold, ()).admitted_clicks()


def billable_ad_clicks(
    spark: SparkSession, data_dir: str, pause_seconds: int = 30, threshold: int = ads.DEFAULT_THRESHOLD
) -> DataFrame:
    """Admitted clicks per day and ad, and how many of them the advertiser pays for."""
    return billing.billable_ad_clicks(ad_click_stream(spark, data_dir, threshold), pause_seconds)


def ad_stream_live_blacklist(spark: SparkSession, data_dir: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    """Admitted clicks of the ad stream while others ban users and lift bans."""
    return run_ad_stream(spark, data_dir, threshold, (), edited=True).admitted_clicks()


def stream_blacklist(spark: SparkSession, data_dir: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    """The blacklist after the whole log: stored entries and users the stream banned."""
    return run_ad_stream(spark, data_dir, threshold, ()).blacklist_now()


def stream_user_ad_counts(spark: SparkSession, data_dir: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    """Daily clicks per user and ad over admitted clicks."""
    return run_ad_stream(spark, data_dir, threshold, ()).user_ad_counts()


def stream_city_ad_clicks(spark: SparkSession, data_dir: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    """Running daily clicks per area, city and ad over admitted clicks."""
    return run_ad_stream(spark, data_dir, threshold, ["city_totals"]).city_ad_totals()


def stream_city_ad_deltas(spark: SparkSession, data_dir: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    """Per arrival batch increments of the daily city-ad clicks."""
    return run_ad_stream(spark, data_dir, threshold, ["city_deltas", "city_totals"]).city_ad_deltas()


def stream_top_area_ads(spark: SparkSession, data_dir: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    """Upserted top three ads per day and area over admitted clicks."""
    return run_ad_stream(spark, data_dir, threshold, ["top_area_ads"]).top_area_ads()


def stream_ad_trend(spark: SparkSession, data_dir: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    """The hourly trend payloads after the stream's last batch."""
    return run_ad_stream(spark, data_dir, threshold, ["ad_trend"]).ad_trend()


def blacklist_effect_daily(spark: SparkSession, data_dir: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    """Per day, parsed clicks, clicks the stream admitted and clicks its blacklist dropped."""
    stream = run_ad_stream(spark, data_dir, threshold, ())
    return _effect(ads.parse_ad_log(read_table(spark, data_dir, "ad_log")), stream.admitted_clicks())


def ad_trend_arrival_window(spark: SparkSession, data_dir: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    """Every 20 seconds, admitted clicks of the past hour of arrival per ad and clock minute."""
    stream = run_ad_stream(spark, data_dir, threshold, ())
    return arrival_window_trend(stream.admitted_rows())


def stream_city_ad_clicks_watermarked(
    spark: SparkSession, data_dir: str, lateness: str = "1 day", threshold: int = ads.DEFAULT_THRESHOLD
) -> DataFrame:
    """Daily city-ad totals over admitted clicks, with state bounded by an event-time watermark.

    The admitted-click table written by the ad stream is read as a stream of
    its own and counted by a native stateful aggregation.
    """
    stream = run_ad_stream(spark, data_dir, threshold, ())
    source = spark.readStream.schema(SCHEMAS["admitted"]).option("basePath", stream.tables.root)
    stored = source.parquet(f"{stream.tables.path('admitted')}/batch_id=*")
    totals = WatermarkedCityTotals(spark, new_run_folder(spark, "city_totals_watermarked"), lateness)
    _run(totals.start(stream.admitted_rows(stored), AVAILABLE_NOW))
    return totals.totals()


def ingest_ad_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click table after streaming the whole log; bad messages go to the quarantine table."""
    use_utc(spark)
    ingest = AdLogIngest(spark, new_run_folder(spark, "ad_ingest"))
    replay(spark, data_dir, "ad_log", ingest.start)
    return ingest.clicks()


def stream_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts per token occurrence, streamed from a seeded state."""
    use_utc(spark)
    stream = TokenStream(spark, new_run_folder(spark, "token_stream"), read_table(spark, data_dir, "token_seeds"))
    replay(spark, data_dir, "token_lines", stream.start)
    return stream.counts()



def order_payment_watch(spark: SparkSession, data_dir: str, limit_minutes: int = 15) -> DataFrame:
    """Every order with its status: paid in time, late or not at all."""
    use_utc(spark)
    watch = OrderWatch(spark, new_run_folder(spark, "order_watch"))
    replay(spark, data_dir, "purchases", watch.start, "action_ts")
    return watch.orders(limit_minutes)
