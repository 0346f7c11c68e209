"""Reference parsers for the source files, built on Python's standard codecs and csv modules."""

import codecs
import csv
import io
import re
from decimal import Decimal

from tests.support import read_table
from vereda import vocabulary
from vereda.extract.files import INCIDENTS, SURVEY_RENAMES
from vereda.functions.survey import SURVEY_CODES

EXACT_HEADERS = {
    "stock": ["Destination", "Origin", "Year", "Total", "Male", "Female"],
    "population": ["country", "year", "population", "netMigration"],
}
NORMALIZED_HEADERS = ["country name", "country code", "series code"]


def number(text, convert=float):
    if text is None or not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip(), re.ASCII
    ):
        return None
    value = Decimal(text.strip())
    return convert(value) if abs(value) < 10**15 else None


def parse_bounded_int(text, min_value, max_value):
    value = number(text, int)
    return value if value is not None and min_value <= value <= max_value else None


class SourceFile:
    def __init__(self, row):
        self.file_id = row["file_id"]
        self.feed = row["feed"]
        content = row["content"]
        if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
            self.encoding = "utf-16"
        elif content.decode("utf-8", "ignore").encode() != content:
            self.encoding = "latin-1"
        else:
            self.encoding = (
                "utf-8-sig" if content.startswith(codecs.BOM_UTF8) else "utf-8"
            )
        lines = [
            line
            for line in csv.reader(
                io.StringIO(content.decode(self.encoding), newline="")
            )
            if line
        ]
        self.header, self.lines = (lines[0], lines[1:]) if lines else ([], [])
        self.loose = [
            next((name for name in self.header if substring in name.lower()), None)
            for substring in NORMALIZED_HEADERS
        ]
        required_columns = (
            self.loose if self.feed == "indicator" else EXACT_HEADERS.get(self.feed, [])
        )
        self.state = (
            "empty"
            if not lines
            else (
                "ok" if set(required_columns) <= set(self.header) else "missing_columns"
            )
        )


def read_source_files(folder):
    return sorted(
        map(SourceFile, read_table(folder, "source_files")),
        key=lambda source_file: source_file.file_id,
    )


def records(folder, feed):
    """Yield ``(source file, record key, raw fields, values by header)`` for each record in a feed's valid files."""
    for source_file in read_source_files(folder):
        if (source_file.feed, source_file.state) == (feed, "ok"):
            for record_no, fields in enumerate(source_file.lines, 1):
                values = {
                    name: value or None
                    for name, value in reversed(list(zip(source_file.header, fields)))
                }
                yield source_file, {
                    "file_id": source_file.file_id,
                    "record_no": record_no,
                }, fields, values


def inspect_source_files(folder):
    return [
        {
            "file_id": source_file.file_id,
            "feed": source_file.feed,
            "encoding": source_file.encoding,
            "header_fields": len(source_file.header),
            "records": len(source_file.lines),
            "short_records": sum(
                len(line) < len(source_file.header) for line in source_file.lines
            ),
            "long_records": sum(
                len(line) > len(source_file.header) for line in source_file.lines
            ),
            "state": source_file.state,
        }
        for source_file in read_source_files(folder)
    ]


def extract_stock_files(folder):
    return [
        key
        | {"destination": values.get("Destination"), "origin": values.get("Origin")}
        | {"year": parse_bounded_int(values.get("Year"), 0, 9999)}
        | {
            name.lower(): number(re.sub("[ ,]", "", values.get(name) or ""))
            for name in ("Total", "Male", "Female")
        }
        for _, key, _, values in records(folder, "stock")
    ]


def extract_population_files(folder):
    return [
        key
        | {
            "country": values.get("country"),
            "year": parse_bounded_int(values.get("year"), 0, 9999),
        }
        | {
            "population": number(values.get("population"), int),
            "net_migration": number(values.get("netMigration")),
        }
        for _, key, _, values in records(folder, "population")
    ]


def extract_incident_files(folder):
    return [
        key | {name: values.get(header) for name, header in INCIDENTS.headers.items()}
        for source_file, key, fields, values in records(folder, "incidents")
        if len(fields) <= len(source_file.header)
    ]


def extract_wide_indicator(folder):
    rows = []
    for source_file, key, fields, values in records(folder, "indicator"):
        country, iso, series = map(values.get, source_file.loose)
        for column_no, (header, cell) in enumerate(zip(source_file.header, fields), 1):
            is_year_column = (
                re.search("201[5-9]|202[0-3]", header)
                and source_file.header.index(header) == column_no - 1
            )
            if series == "SM.POP.NETM" and is_year_column and number(cell) is not None:
                observation = {
                    "year": int(re.search(r"\d{4}", header)[0]),
                    "net_migration": number(cell, round),
                }
                rows.append(
                    key
                    | {"column_no": column_no, "country": country, "iso": iso}
                    | observation
                )
    return sorted(
        rows, key=lambda row: (row["file_id"], row["column_no"], row["record_no"])
    )


def parse_survey_codes(folder):
    return [
        key
        | {
            code: parse_bounded_int(values.get(code), -(2**31), 2**31 - 1)
            for code in SURVEY_CODES
        }
        for _, key, _, values in records(folder, "survey")
    ]


def extract_survey_files(folder):
    return [
        {SURVEY_RENAMES.get(name, name): value for name, value in answer.items()}
        | {
            "sex": vocabulary.SEX_CODES.get(answer["p4_6"], "Other"),
            "motive": vocabulary.MOTIVE_CODES.get(answer["p4_9"], "Other"),
            "category": vocabulary.MOTIVE_CATEGORY_CODES.get(answer["p4_9"], "Social"),
            "status": vocabulary.MIGRATION_STATUS_CODES.get(
                answer["cond_resid"], "Established"
            ),
            "socioeconomic_level": vocabulary.SOCIOECONOMIC_LEVEL_CODES.get(
                answer["tam_loc"], "Middle"
            ),
            "origin_country": "Mexico",
            "destination_country": vocabulary.DESTINATION_CODES.get(
                answer["p4_7c"], "Other"
            ),
        }
        for answer in parse_survey_codes(folder)
    ]


def stream_stock_deliveries(folder):
    rows_by_key = {}
    for record in extract_stock_files(folder):
        if (
            None not in (record["destination"], record["origin"], record["total"])
            and (record["year"] or 0) >= 2015
        ):
            key = {
                "destination": record["destination"].strip(),
                "origin": record["origin"].strip(),
                "year": record["year"],
            }
            initial_row = key | {
                name: record[name] for name in ("total", "male", "female", "file_id")
            }
            rows_by_key.setdefault(tuple(key.values()), initial_row | {"records": 0})[
                "records"
            ] += 1
    return list(rows_by_key.values())
