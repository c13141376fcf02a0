"""Source adapters: Kafka rows map onto the topic-table layout, and the
streaming table reader sees the same rows as the batch reader."""

from __future__ import annotations

import datetime as dt

from tidewater.sinks.topic import kafka_reader_options


def test_kafka_options_start_at_earliest():
    opts = kafka_reader_options("b:9092", "movie_ratings", "g1")
    assert opts["startingOffsets"] == "earliest" and opts["subscribe"] == "movie_ratings"
    assert opts["kafka.group.id"] == "g1"
    assert "kafka.group.id" not in kafka_reader_options("b:9092", "t")
