"""Removing long byte strings that a corpus holds more than once.

This is a suffix sort that leaves most suffixes unsorted. A cover sample of each text stands
for all its strings: the first 32 bytes with the least hash among those in a string of
`LENGTH` bytes. Equal strings have their sample at the same place. So the strings of a text
come in runs around one sample, and whole runs are settled at once:

- If the core of a run, the bytes that all its strings share, occurs once in the corpus,
  none of its strings is repeated.
- If the whole run occurs elsewhere, all of them are.
- Else texts begin or cease to agree there. The run is split into shorter ones with longer
  cores, and at last into single strings. A pair of hashes that cover a core ranks it.

Every step is a grouping or a join by hash. A core, a passage or a text that a third of all
rows share is counted before it is shuffled, and only one copy of it is ever split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brinelake.llm.rolling import LONG, SHORT, long_hashes, mixed, short_hashes, window_minima
from brinelake.llm.words import return_memory, slices
from brinelake.sources.inputs import read_input
from brinelake.storage import stored

LENGTH = 200
_SAMPLES = LENGTH - SHORT + 1  # places where a sample can stand in a string, so the longest run
_SHORTER = (13, 1)
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_SLICE = 1 << 20
_RUNS = "row long, start int, size int, core long, body long"


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in one array, and where each text begins and the last ends."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _hash(hashes: np.ndarray, first: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Hash of `size` bytes from each place, 128 to 384 of them."""
    last = first + size - LONG
    ends = mixed(long_hashes(hashes, first) * _ODD[0] + long_hashes(hashes, last))
    return mixed(ends * _ODD[1] + long_hashes(hashes, (first + last) // 2)) + np.asarray(size, np.uint64)


def _whole_runs(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place, size and core of every run: strings that follow each other in a text and have one sample."""
    least = window_minima(hashes, _SAMPLES)
    edges = np.zeros(starts[-1] + 1, np.int32)
    np.add.at(edges, starts[:-1], 1)
    np.add.at(edges, np.maximum(starts[1:] - LENGTH + 1, starts[:-1]), -1)
    inside = np.cumsum(edges[: len(least)]) > 0
    left_behind = hashes[: len(least) - 1] == least[:-1]
    changed = left_behind | (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    cuts = np.concatenate(([0], np.flatnonzero(changed) + 1, [len(least)]))
    first, size = cuts[:-1], np.diff(cuts)
    first, size = first[inside[first]], size[inside[first]]
    return first, size, least[first]


def _shorter_runs(hashes: np.ndarray, first: np.ndarray, size: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs split where the distance to their sample is a multiple of `width`."""
    ahead = sliding_window_view(hashes, _SAMPLES)[first].argmin(axis=1)
    sample, low = first + ahead, (ahead - size + 1) // width
    parts = ahead // width - low + 1
    run = np.repeat(np.arange(len(first)), parts)
    nearest = (np.arange(len(run)) - np.repeat(np.cumsum(parts) - parts, parts) + low[run]) * width
    begin = np.maximum(sample[run] - nearest - width + 1, first[run])
    end = np.minimum(sample[run] - nearest, (first + size - 1)[run])
    return begin, end - begin + 1, _hash(hashes, sample[run] - nearest, LENGTH - width + 1)


def _told(rows: pa.Array, starts: np.ndarray, hashes: np.ndarray, runs: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.RecordBatch:
    """Rows of `_RUNS`; places are counted from each text's first byte."""
    first, size, core = runs
    text = np.searchsorted(starts, first, "right") - 1
    columns = {
        "row": rows.to_numpy()[text],
        "start": (first - starts[text]).astype(np.int32),
        "size": size.astype(np.int32),
        "core": core.view(np.int64),
        "body": _hash(hashes, first, size - 1 + LENGTH).view(np.int64),
    }
    return pa.RecordBatch.from_pydict(columns)


def _all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in slices(batch.column("text"), _SLICE):
            rows = batch.column("row").slice(done, len(texts))
            done += len(texts)
            data, starts = _bytes(texts)
            if len(data) >= LENGTH:
                hashes = short_hashes(data)
                yield _told(rows, starts, hashes, _whole_runs(hashes, starts))
    return_memory()


def _split_runs(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch.column("text"), _SLICE):
                rows, runs = (batch.column(name).slice(done, len(texts)) for name in ("row", "runs"))
                done += len(texts)
                data, starts = _bytes(texts)
                hashes = short_hashes(data)
                start, size = (pc.struct_field(runs.flatten(), name).to_numpy() for name in ("start", "size"))
                first = start + np.repeat(starts[:-1], pc.list_value_length(runs).to_numpy())
                yield _told(rows, starts, hashes, _shorter_runs(hashes, first, size, width))
        return_memory()

    return split


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text's bytes without the strings that begin in its spans."""
    out = []
    for text, of_text in zip(texts, spans):
        data = (text.as_py() or "").encode()
        if not of_text.is_valid:
            out.append((0, 0, data))
            continue
        start, size = (of_text.values.field(name).to_numpy() for name in ("start", "size"))
        edges = np.zeros(len(data) + 1, np.int32)
        np.add.at(edges, start, 1)
        np.add.at(edges, start + size + LENGTH - 1, -1)
        gone = np.cumsum(edges[:-1]) > 0
        n_spans = int(gone[0]) + np.count_nonzero(gone[1:] & ~gone[:-1])
        out.append((np.count_nonzero(gone), n_spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
    removed, runs, kept = zip(*out) if out else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())], ["n_removed", "n_spans", "kept"])


def _settled(runs: DataFrame) -> DataFrame:
    """The runs whose core is shared: row, start, size, whether all of it is repeated, and whether to split it."""
    often = runs.groupBy("core").count().where("count > 1")
    shared = stored(runs.join(often, "core", "left_semi"), "shared-runs")
    bodies = shared.groupBy("core", "body").agg(F.count("*").alias("copies"), F.min(F.struct("row", "start")).alias("first"))
    unlike = bodies.groupBy("core").agg(F.min("copies").alias("fewest"), F.count("*").alias("kinds")).where("fewest = 1 and kinds > 1")
    bodies = bodies.join(unlike.select("core", F.lit(True).alias("open")), "core", "left")
    split = F.expr("open is not null and first = struct(row, start)")
    return stored(shared.join(bodies, ["core", "body"]).select("row", "start", "size", (F.col("copies") > 1).alias("repeated"), split.alias("split")), "settled-runs")


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Where strings of `LENGTH` bytes begin that also begin anywhere else.

    `texts` has the columns row (long) and text. Rows with the same number must have the
    same text. Returns row and spans, an array of start and size: so many strings begin one
    after the other.
    """
    settled = _settled(stored(texts.mapInArrow(_all_runs, _RUNS), "runs"))
    spans = settled.where("repeated")
    for width in _SHORTER:
        open_runs = settled.where("split").groupBy("row").agg(F.collect_set(F.struct("start", "size")).alias("runs"))
        settled = _settled(stored(texts.join(open_runs, "row").mapInArrow(_split_runs(width), _RUNS), "runs"))
        spans = spans.unionByName(settled.where("repeated"))
    return spans.groupBy("row").agg(F.collect_list(F.struct("start", "size")).alias("spans"))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Take every byte out of the texts that a repeated string of `LENGTH` bytes covers.

    Strings repeat if they begin anywhere else, in the same text or another row's; all are
    judged on the texts as given. Returns document (a struct of all columns given), n_removed
    (bytes), n_spans (stretches) and kept (the bytes that are left). `documents` needs the
    columns doc_id and text; a null text counts as an empty one.
    """
    rows = documents.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("row"), "text")
    spans = repeated_spans(rows.select("row", "text"))
    without = F.arrow_udf(_without, "struct<n_removed: long, n_spans: long, kept: binary>")
    return rows.join(spans, "row", "left").select("document", without("text", "spans").alias("found")).select("document", "found.*")


def whole_characters(kept: Column) -> Column:
    """Bytes as text, without the parts of characters that a cut has left."""

    @F.arrow_udf("string")
    def decoded(values: pa.Array) -> pa.Array:
        return pa.array([v.as_py().decode(errors="ignore") if v.is_valid else None for v in values], pa.string())

    return decoded(kept)


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document: its size, bytes and stretches removed, and a digest of the rest."""
    found = remove_repeats(read_input(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "document.doc_id", F.coalesce(F.octet_length("document.text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
