"""Generate small input tables covering the edge cases that their data contracts allow.

All data is synthetic, including the malformed files and response bodies. Values are drawn from small
pools, so nulls, ties, duplicates, dangling foreign keys and calls targeting the same row are common.
"""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from tests.support import write_tables
from vereda.extract.files import INCIDENTS
from vereda.extract.responses import DEMOGRAPHIC_COUNT_COLUMNS
from vereda.functions.survey import SURVEY_CODES
from vereda.vocabulary import ATOMIC_RISKS, STATUSES

START_TIME = datetime(2025, 1, 1, tzinfo=UTC)
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

PLACES = [
    "Mexico",
    " Mexico\t",
    "mexico",
    "México",
    "Cuba",
    f"Cuba{NO_BREAK_SPACE}",
    "Cubas",
    "Peru",
    "Zed",
    "",
    None,
]
PLACES += ["val d'ébro (rep. of)", 'North, "Old"\r\nTown']
COUNTRY_CODES = [
    "MX",
    " mx",
    "CU",
    "NA",
    "PER",
    "pe ",
    "",
    "A-VERY-LONG-CODE",
    "ZD",
    "VE",
]
NUMBER_STRINGS = [
    "0",
    "1",
    "2.5",
    "-3.5",
    "12.0",
    " 7 ",
    "1e3",
    "+40",
    ".5",
    "1 234",
    "1,200",
]
NUMBER_STRINGS += ["..", "nan", "12d", "1e15", None]
YEARS = [
    "2014",
    "2015",
    "2019.0",
    " 2019 ",
    "2020",
    "2024.9",
    "2024",
    "1999",
    "10000",
    "-1",
    "year",
    None,
]
CAUSES = [
    *ATOMIC_RISKS[:3],
    "Drowning,Violence",
    f"{ATOMIC_RISKS[4]},Violence",
    "Work accident",
    "Overwork",
    " Detained",
]
CAUSES += ["nan", "Unknown", " ", None, "x" * 249, "x" * 250, "x" * 251, "drowning"]
LABELS = ["North", " North", "north", "nan", "", None]
BOUNDARY_LENGTHS = [100, 101, 150, 151, 250, 251]
STATUS_VALUES = [*STATUSES, "returned", None]
SEX_VALUES = ["Male", "Female", "Other", " Male", "male"]

CATALOG_ENTRIES = [
    *(
        (None, "region", name)
        for name in ("Americas", "americas", "Isles", None, "r" * 101, "Unused")
    ),
    *((None, "level", name) for name in ("Low", " Middle", "Middle", "LOW", None)),
    *(
        (None, "category", name)
        for name in (
            "Economic",
            "Social",
            "Security",
            None,
            "Political",
            "Spare",
            "social",
        )
    ),
    *(
        (None, "motive", name, None, None, parent_id)
        for name, parent_id in [
            ("Job search", 12),
            ("Job search", 12),
            ("Other ", 13),
            (None, 13),
            ("Fear", 14),
        ]
        + [
            ("Fear", 15),
            ("Vote", 16),
            ("Orphan", None),
            ("Astray", 1),
            ("m" * 151, 18),
            ("Idle", 17),
            ("Idle too", 17),
        ]
    ),
    *((None, "period", None, None, year) for year in (2015, 2016, 2016, None, 2020)),
    *(
        (None, "risk", name, risk_type)
        for name, risk_type in zip(CAUSES, ["Physical", " Legal", None, "odd"] * 4)
    ),
    *(
        (None, "impact", f'Impact, "{impact_type}"\n', impact_type)
        for impact_type in ("Social", "Economic", " Social", None, "Civic")
    ),
    (None, "colour", "Red"),
]


class SampleDataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.catalog = [
            (entry_id, *entry[1:]) for entry_id, entry in enumerate(CATALOG_ENTRIES, 1)
        ]

    def pick(self, pool):
        return self.random.choice(pool)

    def ids(self, count):
        return self.random.sample(range(1, count * 5 // 4), count)

    def entry(self, kind, exclude_last=0):
        """Return a random catalog ID of ``kind``, skipping the last ``exclude_last``, or occasionally an invalid ID."""
        entry_ids = [entry[0] for entry in self.catalog if entry[1] == kind]
        return self.pick(entry_ids[: len(entry_ids) - exclude_last] * 3 + [1, 999])

    def moment(self):
        return START_TIME + timedelta(
            microseconds=self.random.randrange(5 * 3600 * 10**6)
        )

    def with_copies(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        self.random.shuffle(rows)
        return rows

    def sparse(self, **fields):
        return {
            name: value for name, value in fields.items() if self.random.random() < 0.9
        }

    def body(self, api):
        pick = self.pick
        metric_values = [0, 3, 40, 2.5, -3.5, 900, "7", "-", None]
        if api == "country":
            name = {"common": pick([*PLACES, "n" * 151])}
            payload = [
                self.sparse(
                    name=name,
                    region=pick(["Americas", "AMERICAS", " Isles", "r" * 101, None]),
                )
            ]
        elif api == "indicator":
            dates = ["2015", "2019", "2023", "2024", " 2019", None]
            rows = [
                self.sparse(
                    country={"value": pick(PLACES)},
                    date=pick(dates),
                    value=pick(metric_values),
                )
                for _ in range(6)
            ]
            payload = [{"page": 1}, [*rows[:3], None, *rows[3:]]]
        else:
            items = [
                self.sparse(
                    year=pick([2019, *YEARS]),
                    coo=pick(COUNTRY_CODES),
                    coo_name=pick(PLACES),
                    coa_name=pick(PLACES),
                )
                | self.sparse(
                    **{
                        column: pick(metric_values)
                        for column in DEMOGRAPHIC_COUNT_COLUMNS
                    }
                )
                for _ in range(pick([0, 2, 3, 3, 4]))
            ]
            payload = self.sparse(
                maxPages=pick([1, 3, 3, "3", 2.5, "many"]), items=items
            )
        text = json.dumps(payload)
        return pick(
            [text] * 24
            + [
                text[:-5],
                text + " trailing",
                "",
                None,
                "[]",
                "{}",
                "7",
                "<html></html>",
            ]
        )

    def responses(self):
        rows = []
        for fetch_id in range(1, 91):
            api = self.pick(["country", "indicator", "demographics"] * 5 + ["weather"])
            key = self.pick(COUNTRY_CODES)
            name = self.pick(PLACES) if api == "demographics" else None
            for page in self.pick(
                [[1], [1, 1], [1, 2, 3], [1, 2, 2, 3, 4], [1, 3], [2], [0, 1, 2]]
            ):
                rows.append(
                    (
                        fetch_id,
                        api,
                        key,
                        name,
                        page,
                        self.pick([200] * 12 + [503, None]),
                        self.body(api),
                        START_TIME,
                    )
                )
        return [
            (response_id, *row) for response_id, row in zip(self.ids(len(rows)), rows)
        ]

    def incident(self):
        pools = {
            "incident_year": YEARS,
            "cause": CAUSES,
            "dead": NUMBER_STRINGS,
            "dead_and_missing": NUMBER_STRINGS,
        }
        return {name: self.pick(pools.get(name, LABELS)) for name in INCIDENTS.headers}

    def answer(self):
        pools = {
            "p4_8": [15, 16, 22, 23, 24, 24, 25, 98, 0, 99, 2020, -1, None],
            "p4_7c": [101, 301, 401, 505, 7, None],
        }
        return {
            code: self.pick(pools.get(code, [1, 1, 2, 2, 8, 0, None]))
            for code in SURVEY_CODES
        }

    def record(self, feed):
        pick = self.pick
        if feed == "incidents":
            return dict(zip(INCIDENTS.headers.values(), self.incident().values()))
        if feed == "survey":
            return {
                code: pick([value] * 9 + ["2.7", "x", "4294967297"])
                for code, value in self.answer().items()
            }
        if feed == "population":
            return {
                "country": pick(PLACES),
                "year": pick(YEARS),
                "population": pick(NUMBER_STRINGS),
                "netMigration": pick(NUMBER_STRINGS),
            }
        if feed == "indicator":
            series = pick(["SM.POP.NETM", "SM.POP.NETM", "SM.POP.NETM.FE", None])
            year_values = {
                header: pick(NUMBER_STRINGS)
                for header in (
                    "2014",
                    "2017 [YR2017]",
                    " Y2019 ",
                    "2010-2015 mean",
                    "2017",
                )
            }
            return {
                " COUNTRY NAME": pick(PLACES),
                "Country Code (ISO)": pick([*COUNTRY_CODES, None]),
                "Series Code": series,
                **year_values,
            }
        counts = {
            header: pick(NUMBER_STRINGS) for header in ("Total", "Male", "Female")
        }
        return {
            "Destination": pick(PLACES),
            "Origin": pick(PLACES),
            "Year": pick(YEARS),
            **counts,
        }

    def delivery(self, feed):
        records = self.with_copies([self.record(feed) for _ in range(25)])
        header = [*records[0], "Observación"]
        self.random.shuffle(header)
        header = self.pick([header] * 4 + [header[1:], [*header, header[0]]])
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=self.pick(["\n", "\r\n"]),
            quoting=self.pick([0, csv.QUOTE_ALL]),
        )
        writer.writerows(self.pick([[header], [[], header]]))
        for record in self.pick([records] * 8 + [[]]):
            fields = [
                record.get(name, "more") if position == header.index(name) else "again"
                for position, name in enumerate(header)
            ]
            writer.writerow(
                self.pick(
                    [fields] * 12 + [fields[:-2], [*fields, ""], [], ["Source: nobody"]]
                )
            )
        content = self.pick(
            [buffer.getvalue()] * 6 + [buffer.getvalue().rstrip("\r\n"), "", "\r\n"]
        )
        bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
        bom_variants = [
            (bom + content).encode(encoding)
            for encoding in ("utf-8", "utf-16-le", "utf-16-be")
        ]
        return self.pick([content.encode(), content.encode("latin-1"), *bom_variants])

    def call(self, call_id):
        pick = self.pick
        proc = pick(
            [
                "create_migrant",
                "update_migrant",
                "read_migrant",
                "update_migration",
                "delete_entry",
            ]
            + ["create_migration_risk", "create_migration_impact"]
            + [
                "create_migration",
                "delete_migration",
                "delete_migrant",
                "create_country",
            ]
            * 2
            + ["update_entry"] * 4
        )
        kind_by_proc = {
            "create_migration_risk": "risk",
            "create_migration_impact": "impact",
            "create_country": "region",
        }
        places = [f"Place {i}" for i in range(40)]
        names = places if proc == "create_country" else ["Isles", "SOCIAL", "a", "b"]
        return {
            "call_id": call_id,
            "called_at": self.moment(),
            "db_user": pick(["ana", "Ana", None]),
            "proc": proc,
            "migrant_id": pick([*range(1, 75), None]),
            "migration_id": pick([*range(1, 112), None]),
            "country_id": pick([1, 1, 1, 2, 2, 999, None]),
            "level_id": pick([self.entry("level"), None]),
            "motive_id": self.entry("motive"),
            "period_id": pick([31, 31, 32, 1, None]),
            "entry_id": pick(
                [
                    self.entry(
                        kind_by_proc.get(proc)
                        or pick(["region", "category", "motive", "risk", "level"])
                    )
                ]
                * 9
                + [None]
            ),
            "age": pick([0, 30, 999, -1, None]),
            "sex": pick([*SEX_VALUES, None]),
            "migration_status": pick(STATUS_VALUES),
            "name": pick([*names, *names, "MEXICO", "n" * 101, "n" * 151, None]),
            "iso_code": pick(
                [*(f"c{i}" for i in range(40)), "mx", "C1", "c" * 11, None, None]
            ),
        }

    def admin_call(self, call_id):
        pick = self.pick
        kinds = ["region", "level", "category", "motive", "period", "risk", "impact"]
        read_procs = [
            f"read_{kind}" for kind in (*kinds, "country", "migration", "statistic")
        ]
        write_procs = [
            "create_statistic",
            "update_country",
            "update_country",
            "delete_country",
        ] * 3
        return {
            "call_id": call_id,
            "called_at": self.moment(),
            "db_user": pick(["ana", None]),
            "proc": pick(
                [*(f"create_{kind}" for kind in kinds), *read_procs, *write_procs]
            ),
            "country_id": pick([*range(1, 16), None]),
            "entry_id": pick([self.entry(pick(kinds)), self.entry("category"), None]),
            "migration_id": pick([*range(1, 112), None]),
            "statistic_id": pick([*range(1, 137), None]),
            "name": pick(
                [
                    *"aAbé",
                    "",
                    " a",
                    "ISLES",
                    "low",
                    "cuba",
                    "Spare",
                    *("n" * size for size in BOUNDARY_LENGTHS),
                    None,
                ]
            ),
            "type": pick(["Physical", "Social", "Economic", "social", None]),
            "year": pick([1900, 1901, 2016, 2020, 2155, 2156, None]),
            "total_migrants": pick([5, -5, None]),
            "world_percentage": pick(
                [
                    *map(Decimal, ["1.005", "-1.005", "999.994", "999.995", "-1000"]),
                    None,
                ]
            ),
            "source": pick(["UNHCR", "é" * 100, "é" * 101, None]),
        }

    def tables(self):
        pick, pick_entry_id = self.pick, self.entry
        names = [
            "Mexico",
            "Cuba",
            "Peru",
            " mexico",
            "New Mexico and Cuba",
            "Peru",
            "CUBA",
            "",
            "c" * 151,
            "Zed",
            "Ab",
        ]
        codes = ["MX", "CU", " pe", "MX", None, None, "cu", "", "c" * 11, "NA", "AB"]
        country_ids = [*range(1, len(names) + 1), 1, 1, 1, 2, 999]
        feeds = ["stock", "population", "incidents", "indicator", "survey"] * 8 + [
            "weather"
        ]
        link_kinds = ["risk", "risk", "risk", "impact", "impact", "colour"]
        totals = [0, 0, 10, 10, 25, 1000, -40, None]
        percentages = [Decimal("0.00"), Decimal("1.25"), None]
        sources = ["UNHCR", "UNHCR", "IOM / World Data", "unhcr ", "é" * 101, "", None]
        incidents = [self.incident() for _ in range(120)]
        return {
            "api_responses": self.responses(),
            "source_files": [
                (
                    file_id,
                    feed,
                    f"{feed}/{file_id}.csv",
                    START_TIME,
                    self.delivery(feed),
                )
                for file_id, feed in zip(self.ids(len(feeds)), feeds)
            ],
            "migrant_stock": [
                (row_id, *self.record("stock").values()) for row_id in self.ids(600)
            ],
            "survey_answers": [
                {"answer_id": answer_id, **self.answer()} for answer_id in self.ids(500)
            ],
            "incident_reports": self.with_copies(
                [
                    {
                        "report_id": report_id,
                        **pick(incidents),
                        "received_at": self.moment(),
                    }
                    for report_id in self.ids(200)
                ]
            ),
            "countries": [
                (country_id, *country, pick_entry_id("region", 2))
                for country_id, country in enumerate(zip(names, codes), 1)
            ]
            + [
                (12, "Spare", "SP", None),
                (13, "Nowhere", "sp", None),
                (14, "nowhere", None, None),
            ],
            "catalog_entries": self.catalog,
            "migrants": [
                (
                    migrant_id,
                    pick([0, 20, 35, 120, 121, -1, None]),
                    pick(SEX_VALUES),
                    pick([*country_ids, None]),
                    pick_entry_id("level"),
                    self.moment(),
                )
                for migrant_id in self.ids(60)
            ],
            "migrations": [
                (
                    migration_id,
                    pick(range(1, 70)),
                    pick(country_ids),
                    pick_entry_id("motive", 2),
                    pick([31, pick_entry_id("period")]),
                    pick(STATUS_VALUES),
                )
                for migration_id in self.ids(90)
            ],
            "migration_links": [
                (link_id, kind, pick([*range(1, 40), 999]), pick_entry_id(kind))
                for link_id in self.ids(120)
                for kind in [pick(link_kinds)]
            ],
            "global_statistics": [
                (
                    statistic_id,
                    pick([2013, 2015, 2016, 2019, 2024]),
                    pick(country_ids),
                    pick(totals),
                    pick(percentages),
                    pick(sources),
                )
                for statistic_id in self.ids(110)
            ],
            "change_calls": self.with_copies(
                [self.call(call_id) for call_id in self.ids(1900)]
            ),
            "admin_calls": self.with_copies(
                [self.admin_call(call_id) for call_id in self.ids(1500)]
            ),
        }


def write_edge_case_tables(folder, seed):
    return write_tables(folder, **SampleDataGenerator(seed).tables())
