"""A fake Spark Kafka connector. Each topic has one partition, stored as a directory with one file per write task."""

import datetime as dt
import pickle
import sys
import time
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeKafka(DataSource):
    @classmethod
    def name(cls):
        return "fake_kafka"

    def schema(self):
        headers = "headers array<struct<key: string, value: binary>>"
        return f"value binary, {headers}, partition int, offset bigint, timestamp timestamp"

    def reader(self, schema):
        assert (self.options["startingOffsets"], self.options["includeHeaders"]) == (
            "earliest",
            "true",
        )
        return FakeKafkaWriter(
            Path(self.options["kafka.bootstrap.servers"], self.options["subscribe"])
        )

    def writer(self, schema, overwrite):
        assert self.options["kafka.acks"] == "all" and not overwrite
        return FakeKafkaWriter(
            Path(self.options["kafka.bootstrap.servers"], self.options["topic"])
        )


class FakeKafkaWriter(DataSourceReader, DataSourceWriter):
    def __init__(self, folder):
        self.folder = folder

    def writes(self):
        return [
            pickle.loads(file.read_bytes()) for file in sorted(self.folder.glob("*"))
        ]

    def read(self, partition):
        records = [record for batch in self.writes() for record in batch]
        return iter(
            [
                (*record, 0, offset, dt.datetime.now())
                for offset, record in enumerate(records)
            ]
        )

    def write(self, iterator):
        records = [
            (row.value, [tuple(header) for header in row.headers]) for row in iterator
        ]
        self.folder.mkdir(exist_ok=True)
        (self.folder / str(time.time_ns())).write_bytes(pickle.dumps(records))
        return WriterCommitMessage()
