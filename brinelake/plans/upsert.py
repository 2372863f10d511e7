"""Maintaining the unified table incrementally: merge each run's new sales by sale id.

The table is a stack of layers, each with one row per sale id. A run adds its new sales as one
more layer, so it writes what is new and reads nothing else. Readers merge the layers: of
the rows of an id the first in the survivor order counts, and of equal ones the oldest, so
merging the same rows again changes nothing. Newer layers are folded into an older one once
they are no longer small beside it. So there are few layers, and a sale is rewritten only
when the table has grown by a constant factor.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinelake.operators.silver import silver_batch, silver_stream
from brinelake.operators.unify import keep_first, survivor_order
from brinelake.plans.schedule import FULL_REFRESH, schedule_rows
from brinelake.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from brinelake.sources.csv_drop import bronze_batch
from brinelake.sources.topic import bronze_stream_rows, sales_records

#: A layer stays as it is while it has so many times the size of all newer ones together.
FOLD_BELOW = 2


class Layer(NamedTuple):
    """The merged sales of the runs numbered `first` to `last`."""

    first: int
    last: int

    def covers(self, other: Layer) -> bool:
        return self != other and self.first <= other.first and other.last <= self.last


class UnifiedTable:
    """The unified silver table kept up to date by merges, stored at `path`; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._made: set[Layer] = set()

    def _files(self, path: str):
        """The file system of a path, and the path as it takes it."""
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path

    def _folder(self, layer: Layer) -> str:
        return f"{self.path}/layer-{layer.first}-{layer.last}"

    def _stored(self) -> list[Layer]:
        """All layers in storage, with folded ones and those that a stopped run left incomplete."""
        fs, root = self._files(self.path)
        names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
        return sorted(Layer(*map(int, name.split("-")[1:])) for name in names if name.startswith("layer-"))

    def layers(self) -> list[Layer]:
        """The layers that make up the table, the oldest first."""
        complete = []
        for layer in self._stored():
            fs, done = self._files(f"{self._folder(layer)}/_SUCCESS")
            complete += [layer] if fs.exists(done) else []
        return [layer for layer in complete if not any(other.covers(layer) for other in complete)]

    def _merged(self, layers: list[Layer]) -> DataFrame:
        parts = [self.spark.read.schema(SILVER_SCHEMA).parquet(self._folder(layer)) for layer in layers]
        if len(parts) == 1:
            return parts[0]
        rows = reduce(DataFrame.unionByName, (part.withColumn("_layer", F.lit(i)) for i, part in enumerate(parts)))
        return keep_first(rows, ["sale_id"], [*survivor_order(), F.col("_layer")]).select(*SILVER_COLUMNS)

    def read(self) -> DataFrame:
        """One row per sale id. While there is a single layer, as after `fold`, this is a plain scan."""
        layers = self.layers()
        return self._merged(layers) if layers else self.spark.createDataFrame([], SILVER_SCHEMA)

    def _write(self, layer: Layer, rows: DataFrame) -> None:
        rows.write.parquet(self._folder(layer))
        self._made.add(layer)

    def _next(self) -> int:
        return max((layer.last for layer in self._stored()), default=0) + 1

    def rebuild(self, rows: DataFrame) -> None:
        """Replace the whole table with the merge of `rows`."""
        self._write(Layer(0, self._next()), keep_first(rows, ["sale_id"], survivor_order()))

    def merge(self, new_rows: DataFrame) -> None:
        """Insert new ids; replace a present id only when the new row precedes it."""
        number = self._next()
        self._write(Layer(number, number), keep_first(new_rows, ["sale_id"], survivor_order()))
        layers = self.layers()
        sizes = [fs.getContentSummary(folder).getLength() for fs, folder in (self._files(self._folder(layer)) for layer in layers)]
        start = len(layers) - 1
        while start and sizes[start - 1] < FOLD_BELOW * sum(sizes[start:]):
            start -= 1
        self._fold(layers[start:])

    def fold(self) -> None:
        """Merge all layers into one, for jobs that read the table often."""
        self._fold(self.layers())

    def _fold(self, layers: list[Layer]) -> None:
        if len(layers) > 1:
            # One number further, so that a fold that stopped half-way is not in the way.
            self._write(Layer(layers[0].first, self._next()), self._merged(layers))

    def remove_folded(self) -> list[str]:
        """Delete the layers that the table no longer needs, once no reader is left that began before they were folded.

        Only those that this object has written; the folders of others are returned, for their owner to delete.
        """
        current, left = self.layers(), []
        for layer in self._stored():
            if any(other.covers(layer) for other in current):
                if layer in self._made:
                    fs, folder = self._files(self._folder(layer))
                    fs.delete(folder, True)
                else:
                    left.append(self._folder(layer))
        return left


def replay_upserts(spark: SparkSession, path: str, runs: DataFrame, lines: DataFrame, records: DataFrame) -> UnifiedTable:
    """Replay the schedule, merging into the unified table the sales first visible to each run.

    A run's new input is the files landed, and the sales-topic records
    appended, since the previous run started. A full_refresh run rebuilds the
    table from everything visible.
    """
    table = UnifiedTable(spark, path)
    previous: dt.datetime | None = None
    sales = sales_records(records)
    for run in schedule_rows(runs):
        until = F.lit(run.started_at)
        if run.mode == FULL_REFRESH or previous is None:
            new_lines = lines.where(F.col("landed_at") < until)
            new_records = sales.where(F.col("timestamp") < until)
        else:
            since = F.lit(previous)
            new_lines = lines.where((F.col("landed_at") >= since) & (F.col("landed_at") < until))
            new_records = sales.where((F.col("timestamp") >= since) & (F.col("timestamp") < until))
        # Cleaning reads numbers from text as well, so no types are inferred and each file is parsed once.
        rows = silver_batch(bronze_batch(new_lines, run.started_at, numeric_fields=[])).unionByName(
            silver_stream(bronze_stream_rows(new_records, run.started_at))
        )
        if run.mode == FULL_REFRESH or previous is None:
            table.rebuild(rows)
        else:
            table.merge(rows)
        table.remove_folded()
        previous = run.started_at
    return table
