"""Broker replay: publish stored messages to a Kafka topic, so that a job can read them again from there.

Every message id gives one record, valid or not, with its bytes unchanged. The
id and the attributes travel as headers, from which
:func:`rillet.sources.messages.kafka_to_messages` restores the message.

Run the job (needs Spark's Kafka connector on the classpath)::

    python -m rillet.plans.broker_replay --input topics/rides --output_topic kafka://host:9092/rides
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from rillet.sources.files import read_named
from rillet.sources.messages import messages_to_kafka, publish, read_messages


def run_broker_replay(spark: SparkSession, topic: str, output_topic: str) -> None:
    """Publish each stored message of a topic folder once to ``output_topic``."""
    publish(read_messages(spark, topic).dropDuplicates(["message_id"]), output_topic)


def ride_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records that a replay of the stored ride messages hands to the broker."""
    return messages_to_kafka(read_named(spark, data_dir, "ride_messages").dropDuplicates(["message_id"]))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Publish stored messages to a broker's topic.")
    parser.add_argument("--input", required=True, help="topic folder of stored messages")
    parser.add_argument("--output_topic", required=True, help="kafka://host:port/topic")
    args = parser.parse_args(argv)
    run_broker_replay(SparkSession.builder.appName("broker_replay").getOrCreate(), args.input, args.output_topic)


if __name__ == "__main__":
    main()
