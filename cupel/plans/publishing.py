"""Publish stored transactions to a topic for replays and backfills."""

import logging

from pyspark.sql import DataFrame

from cupel.operators.messages import encode_events
from cupel.sources.broker import DEFAULT_TOPIC, Broker

logger = logging.getLogger(__name__)


def publish_events(
    events: DataFrame, broker: Broker, topic: str = DEFAULT_TOPIC
) -> int:
    """Publish each row, without cleaning, as a keyless JSON message and return the count."""
    broker.publish(encode_events(events), topic)
    message_count = events.count()
    logger.info("Published %d messages to %s", message_count, topic)
    return message_count
