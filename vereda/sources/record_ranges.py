"""Read CSV files of any size in parallel, even when quoted fields contain line breaks.

Record boundaries depend on every preceding quote, and UTF-8 validity depends on every byte. Each file is
therefore split into byte ranges, with each line assigned to the range it starts in, and read in two passes:

1. Scan each range independently to validate UTF-8 and find the record offsets for both possible initial
   states: outside and inside quotes.
2. Run a prefix scan over the summaries (one small row per range) to resolve the encoding, each range's initial
   quote state, and from that the offset and number of its first record.
3. Read and decode each range's records, up to the first record of the next range.

Consecutive quotes are processed as runs. An even-length run leaves the state unchanged. An odd-length run closes
a quoted section. Outside quotes, it opens one if it starts a field and is closed later; otherwise it is a literal.
"""

import codecs
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vereda.storage.worker_files import resolve_filesystem, iter_rows

# A quote not closed within this many bytes is a literal, so the rest of the file is not parsed as one record.
MAX_QUOTED_BYTES = 128 << 20

_PROBE_BYTES = 1 << 16
_LINE_FEED, _RETURN, _QUOTE, _COMMA = b'\n\r",'
# Maps each byte order mark (BOM) to its encoding name, Python codec and code unit dtype.
_BOM_ENCODINGS = {
    codecs.BOM_UTF16_LE: ("utf-16", "utf-16-le", "<u2"),
    codecs.BOM_UTF16_BE: ("utf-16", "utf-16-be", ">u2"),
    codecs.BOM_UTF8: ("utf-8-sig", "utf-8", "u1"),
    b"": ("utf-8", "utf-8", "u1"),
}
_FALLBACK_ENCODING = "latin-1"

_FILE_FIELDS = {
    "file_id": pa.int64(),
    "feed": pa.string(),
    "path": pa.string(),
    "encoding": pa.string(),
}
_SUMMARY_SCHEMA = pa.schema(
    {
        **_FILE_FIELDS,
        **dict.fromkeys(["length", "start", "stop"], pa.int64()),
        "only_as": pa.string(),
        "has_quotes": pa.bool_(),
        "ends_inside": pa.list_(pa.bool_()),
        "readings": pa.list_(
            pa.struct(dict.fromkeys(["records", "first", "second"], pa.int64()))
        ),
    }
)
_CHUNK_SCHEMA = pa.schema(
    {
        **_FILE_FIELDS,
        "first_record": pa.int64(),
        "opening": pa.string(),
        "text": pa.string(),
    }
)


class _SourceFile:
    """An open file, read only up to the length recorded when it was listed."""

    def __init__(self, file: pa.NativeFile, path: str, length: int):
        self.file = file
        self.path = path
        self.length = length
        prefix = self.read(0, min(length, 3))
        self.mark = next(bom for bom in _BOM_ENCODINGS if prefix.startswith(bom))
        self.encoding, self.codec, unit_dtype = _BOM_ENCODINGS[self.mark]
        self.unit = np.dtype(unit_dtype)

    def read(self, start: int, stop: int) -> bytes:
        if len(data := self.file.read_at(stop - start, start)) < stop - start:
            raise OSError(f"{self.path} has become shorter since it was listed")
        return data

    def line_starts(self, data: bytes) -> np.ndarray:
        """Return the byte offset following each line feed."""
        code_units = np.frombuffer(data, self.unit, len(data) // self.unit.itemsize)
        return (np.flatnonzero(code_units == _LINE_FEED) + 1) * self.unit.itemsize

    def next_line(self, offset: int, limit: int) -> int:
        """Return the first line start at or after ``offset``, or ``limit`` if there is none before it."""
        for probe in range(offset - self.unit.itemsize, limit, _PROBE_BYTES):
            if len(
                line_offsets := self.line_starts(
                    self.read(probe, min(probe + _PROBE_BYTES, limit))
                )
            ):
                return probe + int(line_offsets[0])
        return limit

    def text(self, start: int, stop: int, encoding: str) -> str:
        """Decode a range of complete lines, dropping malformed UTF-16 code units."""
        return self.read(start, stop).decode(
            _FALLBACK_ENCODING if encoding == _FALLBACK_ENCODING else self.codec,
            "ignore",
        )


@contextmanager
def _opened(row: dict) -> Iterator[_SourceFile]:
    fs, path = resolve_filesystem(row["path"])
    with fs.open_input_file(path) as file:
        yield _SourceFile(file, row["path"], row["length"])


def _analyze_quotes(text: bytes, line_offsets: np.ndarray) -> dict:
    """Summarize the quote state and record boundaries of the lines that start at ``line_offsets`` in the file.

    ``ends_inside`` holds the final quote state for each initial state (outside, then inside quotes). ``readings``
    holds two candidate parses per initial state: one where a quote left open is closed later, and one where it is not.
    """
    # The trailing line feed, read at index -1, acts as the line break before the first line.
    buffer = np.frombuffer(text + b"\0\0\n", np.uint8)
    line_starts = np.append(0, np.flatnonzero(buffer[:-1] == _LINE_FEED) + 1)
    non_empty = (line_starts < len(text)) & (
        buffer[line_starts + (buffer[line_starts] == _RETURN)] != _LINE_FEED
    )
    quote_offsets = np.flatnonzero(buffer == _QUOTE)
    run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
    odd_runs = quote_offsets[
        run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
    ]
    may_open = np.isin(buffer[odd_runs - 1], [_COMMA, _LINE_FEED])
    runs_before = np.searchsorted(odd_runs, line_starts)

    summary = {"has_quotes": len(odd_runs) > 0, "ends_inside": [], "readings": []}
    for starts_inside in (0, 1):
        toggles = starts_inside + np.cumsum(may_open)
        in_quotes = (
            np.append(
                starts_inside,
                toggles - np.maximum.accumulate(np.where(may_open, 0, toggles)),
            )
            % 2
            == 1
        )
        summary["ends_inside"].append(bool(in_quotes[-1]))
        for closed_later in (True, False):
            in_quotes[-1] &= closed_later
            record_starts = line_offsets[non_empty & ~in_quotes[runs_before]]
            summary["readings"].append(
                {
                    "records": len(record_starts),
                    **dict(zip(("first", "second"), record_starts[:2].tolist())),
                }
            )
    return summary


def _summarize_range(source: _SourceFile, start: int, size: int) -> Iterator[dict]:
    """Yield the summary of a byte range, or nothing if no line starts in it.

    A UTF-8 BOM is ordinary text if the file turns out to be Latin-1, so the range containing it yields
    one summary per encoding, tagged with ``only_as``.
    """
    end = min(start + size, source.length)
    if start:
        offset_by_encoding = (
            {None: offset} if (offset := source.next_line(start, end)) < end else {}
        )
    elif source.mark == codecs.BOM_UTF8:
        offset_by_encoding = {source.encoding: len(source.mark), _FALLBACK_ENCODING: 0}
    else:
        offset_by_encoding = {None: len(source.mark)}
    for assumed_encoding, offset in offset_by_encoding.items():
        stop = source.next_line(start + size, source.length)
        data = source.read(offset, stop)
        text = data.decode(source.codec, "ignore").encode()
        encoding = source.encoding
        if source.codec == "utf-8" and len(text) < len(data):
            text, encoding = data, _FALLBACK_ENCODING
        line_offsets = offset + np.append(0, source.line_starts(data))
        yield {
            "stop": stop,
            "encoding": encoding,
            "only_as": assumed_encoding,
            **_analyze_quotes(text, line_offsets),
        }


def _scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in iter_rows(batches):
        with _opened(row) as source:
            summaries = [
                row | summary
                for summary in _summarize_range(
                    source, row["start"], row["range_bytes"]
                )
            ]
        yield pa.RecordBatch.from_pylist(summaries, _SUMMARY_SCHEMA)


def _compute_record_spans(summaries_df: DataFrame) -> DataFrame:
    """Compute the byte span, first record number and header span for each range in which a record starts.

    A file with no records keeps one row, with null start offsets.
    """
    file_window = Window.partitionBy("file_id")
    preceding, following = (
        file_window.orderBy(order("start")).rowsBetween(Window.unboundedPreceding, -1)
        for order in (F.asc, F.desc)
    )

    def sum_preceding(column: str):
        return F.coalesce(F.sum(column).over(preceding), F.lit(0))

    has_quotes = F.col("has_quotes")
    has_stray_quote = F.col("stray")
    ends_inside = F.col("ends_inside")
    bytes_to_next_quote = F.min(F.when(has_quotes, F.col("start"))).over(
        following
    ) - F.col("stop")
    # A range whose final state is independent of its initial state resets the scan, so earlier quotes do not matter.
    last_reset = F.max(
        F.when(
            has_stray_quote | (ends_inside[0] == ends_inside[1]), F.col("flips_before")
        )
    ).over(preceding)
    starts_inside = (F.col("flips_before") - F.coalesce(last_reset, F.lit(0))) % 2
    has_invalid_utf8 = F.bool_or(F.col("encoding") == _FALLBACK_ENCODING).over(
        file_window
    )
    return (
        summaries_df.withColumn(
            "encoding",
            F.when(has_invalid_utf8, _FALLBACK_ENCODING).otherwise(F.col("encoding")),
        )
        .where("only_as IS NULL OR only_as = encoding")
        .withColumn(
            "stray",
            has_quotes
            & F.coalesce(bytes_to_next_quote > MAX_QUOTED_BYTES, F.lit(True)),
        )
        .withColumn("flips", (ends_inside[0] & ~has_stray_quote).cast("int"))
        .withColumn("flips_before", sum_preceding("flips"))
        .withColumn(
            "reading",
            F.col("readings")[
                (2 * starts_inside + has_stray_quote.cast("int")).cast("int")
            ],
        )
        .select(*_FILE_FIELDS, "length", "start", "reading.*")
        .withColumn("in_file", F.sum("records").over(file_window))
        .where("records > 0 OR (in_file = 0 AND start = 0)")
        .withColumn(
            "stop",
            F.coalesce(F.lead("first").over(file_window.orderBy("start")), "length"),
        )
        .withColumn("first_record", sum_preceding("records"))
        .withColumn("header_start", F.min("first").over(file_window))
        .withColumn(
            "header_stop", F.min(F.coalesce("second", "stop")).over(file_window)
        )
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in iter_rows(batches):
        if row["records"]:
            with _opened(row) as source:
                row["opening"] = source.text(
                    row["header_start"], row["header_stop"], row["encoding"]
                )
                row["text"] = source.text(row["first"], row["stop"], row["encoding"])
        yield pa.RecordBatch.from_pylist([row], _CHUNK_SCHEMA)


def read_in_chunks(files_df: DataFrame, num_partitions: int) -> DataFrame:
    """Split non-empty files into record-aligned chunks of about ``range_bytes``, which must be even.

    Each chunk has its file's ``file_id``, ``feed``, ``path`` and ``encoding``, the header text in ``opening``,
    its own ``text``, and its ``first_record`` number (the header is record 0). A task holds only one range in
    memory at a time, plus any record that crosses the end of that range.
    """
    start_offsets = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, "range_bytes")
    ).alias("start")
    ranges_df = files_df.select(
        "file_id", "feed", "path", "length", "range_bytes", start_offsets
    )
    summaries_df = ranges_df.repartition(num_partitions).mapInArrow(
        _scan_ranges, from_arrow_schema(_SUMMARY_SCHEMA)
    )
    return (
        _compute_record_spans(summaries_df)
        .repartition(num_partitions)
        .mapInArrow(_read, from_arrow_schema(_CHUNK_SCHEMA))
    )
