"""Parse raw CSV source files, each with its own encoding, header and column order.

Spark's CSV reader applies one encoding and one header to every file in a scan. Here both are
per-file column values, so any number of heterogeneous files can be read in one batch or streaming scan.

The input is either rows with binary ``content`` or a landing directory listing, whose large files are read in
parallel chunks. The task that reads a file or chunk splits it into blocks of complete records. The blocks
are then staged or shuffled to distribute field parsing, projection and casting evenly across tasks.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.functions.text import mentions
from vereda.sources.landing import read_landed_files

RECORDS_PER_BLOCK = 2000

_FILE_COLUMNS = ("file_id", "feed", "path", "encoding", "header")

# A quote opens a quoted section only at the start of a field; anywhere else it is a literal. Possessive
# quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_RECORD_PATTERN = (
    rf'(?:\r?\n)*+((?:[^"\r\n]++|(?<![^,\n])"{_QUOTED_TEXT_PATTERN}"|"|\r(?!\n))++)'
)
# Captures the text between a field's quotes or, if it is not properly quoted, everything up to the next comma.
_FIELD_PATTERN = rf'"?((?<="){_QUOTED_TEXT_PATTERN}(?=",)|(?<!")[^,]*+)"?,'


def _decode_utf16(content: Column) -> Column:
    """Decode UTF-16, dropping malformed code units that would make Spark's ``decode`` fail the job."""

    def build_valid_run_pattern(template: str) -> str:
        bmp, lead, trail = (
            template.format(high)
            for high in (r"[^\xD8-\xDF]", r"[\xD8-\xDB]", r"[\xDC-\xDF]")
        )
        return rf"(?s)\G((?:{bmp}|{lead}{trail})*+).{{0,2}}"

    octets = F.decode(content, "ISO-8859-1")
    pattern = F.when(
        _starts_with(content, b"\xff\xfe"), build_valid_run_pattern(".{}")
    ).otherwise(build_valid_run_pattern("{}."))
    sanitized = F.encode(F.regexp_replace(octets, pattern, "$1"), "ISO-8859-1")
    # Only a surrogate or an odd trailing byte can be malformed.
    may_be_malformed = (F.length(content) % 2 == 1) | octets.rlike(r"[\xD8-\xDF]")
    return F.decode(F.when(may_be_malformed, sanitized).otherwise(content), "UTF-16")


def _starts_with(content: Column, prefix: bytes) -> Column:
    return F.startswith(content, F.lit(prefix))


def detect_encoding(content: Column) -> Column:
    """Detect UTF-16 by its BOM, then UTF-8 by validation, and fall back to Latin-1, which accepts any bytes."""
    return (
        F.when(
            _starts_with(content, b"\xff\xfe") | _starts_with(content, b"\xfe\xff"),
            "utf-16",
        )
        .when(~F.is_valid_utf8(content.cast("string")), "latin-1")
        .when(_starts_with(content, b"\xef\xbb\xbf"), "utf-8-sig")
        .when(content.isNotNull(), "utf-8")
    )


def _decode_whole_files(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with the detected ``encoding`` and decoded ``text``, which is also used as ``opening``."""
    content = F.col("content")
    encoding = F.col("encoding")
    text = (
        F.when(encoding == "utf-8", content.cast("string"))
        .when(encoding == "utf-8-sig", F.substr(content, F.lit(4)).cast("string"))
        .when(encoding == "utf-16", _decode_utf16(content))
        .otherwise(F.decode(content, "ISO-8859-1"))
    )
    return (
        files_df.withColumn("encoding", detect_encoding(content))
        .withColumn("text", text)
        .withColumns(
            {"opening": F.col("text"), "first_record": F.lit(0).cast("bigint")}
        )
        .drop("content")
    )


def _decode_to_chunks(files_df: DataFrame) -> DataFrame:
    if "content" in files_df.columns:
        return _decode_whole_files(files_df)
    whole_df, chunks_df = read_landed_files(files_df)
    return (
        _decode_whole_files(whole_df)
        if chunks_df is None
        else _decode_whole_files(whole_df).unionByName(chunks_df)
    )


def _parse_fields(record: Column) -> Column:
    """Parse a record into an array of strings. Most records have no quotes and only need a plain split."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G{_FIELD_PATTERN}")
    )
    unescaped = F.transform(
        fields, lambda field: F.replace(field, F.lit('""'), F.lit('"'))
    )
    return (
        F.when(~record.contains('"'), F.split(record, ","))
        .when(record.contains('""'), unescaped)
        .otherwise(fields)
    )


def field_at(index: Column) -> Column:
    """Return the record's field at a zero-based index, or null if it is empty or missing."""
    return F.nullif(F.get("fields", index), F.lit(""))


def split_into_blocks(files_df: DataFrame) -> DataFrame:
    """Split files into text blocks, each with its ``first_record`` number and the file's parsed ``header``.

    A file with no records produces a single null block.
    """
    header_line = F.col("header_line")
    blocks = F.regexp_extract_all(
        "text", F.lit(rf"\G(?:{_RECORD_PATTERN}){{1,{RECORDS_PER_BLOCK}}}+"), 0
    )
    first_record = (
        F.col("first_record")
        + F.coalesce("block_no", F.lit(0)).cast("bigint") * RECORDS_PER_BLOCK
    )
    return (
        _decode_to_chunks(files_df)
        .withColumn(
            "header_line", F.regexp_extract("opening", rf"\A{_RECORD_PATTERN}", 1)
        )
        .withColumn("header", F.when(header_line != "", _parse_fields(header_line)))
        .select(
            *_FILE_COLUMNS,
            "first_record",
            F.posexplode_outer(blocks).alias("block_no", "block"),
        )
        .select(*_FILE_COLUMNS, first_record.alias("first_record"), "block")
    )


def _repartition_blocks(blocks_df: DataFrame) -> DataFrame:
    return blocks_df.repartition("file_id", "first_record")


def _split(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into one row per record, with ``record_no`` and ``fields``. The header is record 0."""
    records = F.regexp_extract_all("block", F.lit(rf"\G{_RECORD_PATTERN}"))
    return (
        blocks_df.select("*", F.posexplode_outer(records).alias("place", "record"))
        .withColumns(
            {
                "record_no": F.col("first_record") + F.col("place"),
                "fields": _parse_fields(F.col("record")),
            }
        )
        .drop("first_record", "block", "place", "record")
    )


@dataclass(frozen=True)
class Feed:
    """The columns to extract from a feed's files, as a mapping of output column name to source header.

    If ``required`` is set, a file missing any of them is invalid; otherwise the missing column is null.
    If ``loose`` is set, headers are matched by case-insensitive substring. The first match is used.
    """

    name: str
    headers: Mapping[str, str]
    required: bool = False
    loose: bool = False

    def places(self) -> Column:
        """Return the zero-based index of each mapped column in ``header``, or -1 if it is missing."""

        def find_position(expected: str) -> Column:
            if self.loose:
                return F.array_position(
                    F.transform("header", lambda header: mentions(header, expected)),
                    True,
                )
            return F.array_position("header", expected)

        return F.transform(
            F.array(*map(find_position, self.headers.values())),
            lambda pos: pos.cast("int") - 1,
        )

    def lacks_columns(self) -> Column:
        return F.array_contains(self.places(), -1) if self.required else F.lit(False)

    def blocks(self, files_df: DataFrame) -> DataFrame:
        """Split this feed's files into blocks and repartition them across tasks."""
        return _repartition_blocks(
            split_into_blocks(files_df.filter(F.col("feed") == self.name))
        )

    def records(
        self, blocks_df: DataFrame, **from_header: Callable[[Column], Column]
    ) -> DataFrame:
        """Parse blocks of valid files into records with ``file_id``, ``record_no`` and the mapped string columns.

        The full ``fields`` array is retained. Each keyword argument adds a column derived from the
        header, computed once per block rather than once per record.
        """
        projected_df = blocks_df.select(
            "file_id",
            "first_record",
            F.when(~self.lacks_columns(), F.col("block")).alias("block"),
            self.places().alias("places"),
            *(
                derive(F.col("header")).alias(name)
                for name, derive in from_header.items()
            ),
        )
        mapped_columns = {
            name: field_at(F.col("places")[index])
            for index, name in enumerate(self.headers)
        }
        return (
            _split(projected_df)
            .filter(F.col("record_no") > 0)
            .withColumns(mapped_columns)
            .drop("places")
        )


def classify_file(*feeds: Feed) -> Column:
    """Classify a file as ``unreadable``, ``empty``, ``missing_columns`` (required by its feed) or ``ok``."""
    state = F.when(F.col("encoding").isNull(), "unreadable").when(
        F.col("header").isNull(), "empty"
    )
    for feed in feeds:
        state = state.when(
            (F.col("feed") == feed.name) & feed.lacks_columns(), "missing_columns"
        )
    return state.otherwise("ok")


def inspect_files(files_df: DataFrame, *feeds: Feed) -> DataFrame:
    """Profile each file: its encoding, its state, and how many records have fewer or more fields than the header."""
    header_fields = F.coalesce(F.array_size("header"), F.lit(0))
    blocks_df = _repartition_blocks(split_into_blocks(files_df)).withColumns(
        {"header_fields": header_fields, "state": classify_file(*feeds)}
    )
    records_df = _split(blocks_df).withColumn(
        "surplus", F.array_size("fields") - F.col("header_fields")
    )
    counts = {
        "records": F.count_if(F.col("record_no") > 0),
        "short_records": F.count_if(F.col("surplus") < 0),
        "long_records": F.count_if(F.col("surplus") > 0),
    }
    keys = ["file_id", "feed", "encoding", "header_fields"]
    file_stats_df = records_df.groupBy(*keys, "state").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return file_stats_df.select(*keys, *counts, "state")
