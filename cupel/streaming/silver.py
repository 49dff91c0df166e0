"""Stream valid transactions into the silver table, deduplicating by id with no watermark."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.operators.anomalies import flag_threshold_anomalies
from cupel.operators.cleaning import (
    get_arrival_order_columns,
    is_valid_transaction,
    with_event_date,
)
from cupel.schemas import SILVER_EVENT_SCHEMA, TRANSACTION_FIELDS
from cupel.sources.tables import DATE_PARTITIONING, Table
from cupel.streaming.novelty import with_new_key_markers
from cupel.streaming.sinks import (
    IdempotentAppender,
    StreamJob,
    StreamOutput,
    infer_output_schema,
    start_update_stream,
)


def _first_arrival_aggs(order_columns: tuple[str, ...]) -> list[Column]:
    """Build aggregates for the ordering columns of a group's first row. One numeric column avoids a sort."""
    if len(order_columns) == 1:
        return [F.min(order_columns[0]).alias(order_columns[0])]
    return [F.min(F.struct(*order_columns))[name].alias(name) for name in order_columns]


def start_silver(events: DataFrame, output: StreamOutput) -> StreamJob:
    """Append each id's first row, if it is valid, to a table partitioned by ``event_date``.

    Rows are ordered by batch, then by ``get_arrival_order_columns``. The state stores ids rather
    than full rows. The table is append-only, so the gold jobs can read it as a stream.
    """
    order_columns = get_arrival_order_columns(events)
    columns = ["id", *order_columns, *TRANSACTION_FIELDS[1:]]
    events_with_id = events.filter(F.col("id").isNotNull()).select(columns)
    with_markers = with_new_key_markers(
        events_with_id, ["id"], *_first_arrival_aggs(order_columns)
    )

    def clean_batch(batch: DataFrame) -> DataFrame:
        # Join markers to rows on the arrival order columns, which unlike the id are never skewed.
        valid = batch.filter(~F.col("is_marker") & is_valid_transaction())
        first_arrivals = valid.join(
            batch.filter("is_marker").select(*order_columns),
            list(order_columns),
            "semi",
        )
        return flag_threshold_anomalies(with_event_date(first_arrivals.select(columns)))

    table = Table(events.sparkSession, output.path, DATE_PARTITIONING)
    append = IdempotentAppender(table, order_columns)
    query = start_update_stream(
        with_markers,
        output,
        lambda batch, batch_id: append(clean_batch(batch), batch_id),
    )
    return StreamJob(query, table, infer_output_schema(with_markers, clean_batch))


def read_silver_stream(
    spark: SparkSession, path: str, table_format: str = "parquet", **options: str
) -> DataFrame:
    """Read a silver table as a stream, which may start before the table has any rows."""
    table = Table(spark, path, DATE_PARTITIONING, table_format)
    table.create_folder()
    return table.read_stream(SILVER_EVENT_SCHEMA, **options)
