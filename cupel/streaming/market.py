"""Maintain the latest scored market snapshot from a stream of quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.market import is_priced, normalize_market, score_market
from cupel.sources.tables import SNAPSHOT_PARTITIONING, Table
from cupel.streaming.sinks import (
    StreamJob,
    StreamOutput,
    make_caching_writer,
    infer_output_schema,
)


def start_market_status(quotes: DataFrame, output: StreamOutput) -> StreamJob:
    """Maintain the silver rows of the latest snapshot that has priced quotes.

    A snapshot may span batches, and each new row changes the scores of the others. Scores are
    therefore recomputed from the stored rows and the incoming batch; no other state is kept.
    """
    priced_quotes = normalize_market(quotes).filter(is_priced())
    status_table = Table(quotes.sparkSession, output.path, SNAPSHOT_PARTITIONING)

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        combined = batch.unionByName(status_table.read(priced_quotes.schema))
        fetched_at = F.unix_micros("fetched_at")
        latest_snapshot = combined.filter(
            fetched_at == F.lit(combined.agg(F.max(fetched_at)).first()[0])
        )
        status_table.replace_snapshot(
            score_market(latest_snapshot.dropDuplicates(["quote_id"]))
        )

    query = (
        output.writer(priced_quotes, "append")
        .foreachBatch(make_caching_writer(write_batch))
        .start()
    )
    return StreamJob(
        query, status_table, infer_output_schema(priced_quotes, score_market)
    )
