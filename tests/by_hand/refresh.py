"""Reference implementations of the statistics and refresh jobs, built from the reference parsers and SQL queries."""

from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from operator import itemgetter
from tempfile import TemporaryDirectory

from tests.by_hand import deliveries
from tests.support import read_table, run_duckdb_query, write_tables
from vereda.clean import sql as clean_sql
from vereda.extract import sql as extract_sql
from vereda.load import sql as load_sql
from vereda.reports import sql as reports_sql
from vereda.warehouse.model import CATALOG_TABLES


def clean_statistics(folder):
    observations = sorted(
        run_duckdb_query(folder, extract_sql.EXTRACT_NET_MIGRATION),
        key=itemgetter("fetch_id", "position"),
    )
    stock_rows = sorted(
        run_duckdb_query(folder, clean_sql.CLEAN_STOCK), key=itemgetter("line_id")
    )
    sources = {
        "WB_API": observations,
        "WB_CSV": deliveries.extract_wide_indicator(folder),
        "WORLDPOP": [
            row | {"iso": ""}
            for row in deliveries.extract_population_files(folder)
            if row["country"]
        ],
        "UNDESA": [
            {
                "iso": "",
                "country": row["origin"],
                "year": row["year"],
                "net_migration": row["total"],
            }
            for row in stock_rows
            if row["destination"].strip() == "Mexico"
        ],
    }
    first_totals, world_totals = {}, Counter()
    for source, rows in sources.items():
        for iso, country, year, value in map(
            itemgetter("iso", "country", "year", "net_migration"), rows
        ):
            if None not in (iso, year, value) and year >= 2015:
                world_totals[source, year] += int(abs(value))
                first_totals.setdefault(
                    (source, iso.strip().upper(), country and country.strip(), year),
                    int(abs(value)),
                )

    def compute_percentage(total, world_total):
        return (
            Decimal(round(Fraction(10_000 * total, world_total))) / 100
            if world_total
            else None
        )

    return [
        {"source": source, "iso": iso, "country": country, "year": year}
        | {
            "total_migrants": total,
            "world_percentage": compute_percentage(total, world_totals[source, year]),
        }
        for (source, iso, country, year), total in first_totals.items()
    ]


def load_statistics(folder):
    countries = sorted(read_table(folder, "countries"), key=itemgetter("country_id"))
    ids_by_code = {
        row["iso_code"].strip().upper(): row["country_id"]
        for row in countries
        if (row["iso_code"] or "").strip()
    }
    ids_by_name = {row["name"].strip().lower(): row["country_id"] for row in countries}
    rows = [
        row | {"feed": row["source"], "source": "IOM / World Data"}
        for row in clean_statistics(folder)
    ]
    for row in run_duckdb_query(folder, clean_sql.CLEAN_DEMOGRAPHICS):
        statistic = {
            "iso": row["iso_origin"],
            "country": row["origin"],
            "year": row["year"],
            "total_migrants": row["total"],
        }
        rows.append(
            statistic
            | {"feed": "UNHCR", "source": "UNHCR", "world_percentage": Decimal(0)}
        )
    for row in rows:
        code_match = ids_by_code.get(row["iso"])
        name_match = ids_by_name.get(row["country"] and row["country"].lower())
        row.update(
            country_id=code_match or name_match,
            matched_by="code" if code_match else "name" if name_match else "none",
        )
    return rows


class ReferenceRefresh:
    """Expected per-phase row counts and exported views for a full refresh from ``folder``."""

    def __init__(self, folder, scratch_dir):
        self._folders = (scratch_dir / str(step) for step in range(100))
        self._tables = {
            name: read_table(folder, name)
            for name in ("api_responses", "source_files", "catalog_entries")
        }
        self._extract(folder)
        self._clean()
        self._load()
        self.exports = run_duckdb_query(
            self._folder, f"SELECT * EXCLUDE (ok) FROM ({reports_sql.EXPORT_VIEWS})"
        )
        self.comparison = run_duckdb_query(
            self._folder, reports_sql.INTERNATIONAL_COMPARISON
        )

    def _store(self, **tables):
        self._tables |= tables
        self._folder = write_tables(next(self._folders), **self._tables)

    def _extract(self, folder):
        raw = {
            "countries": run_duckdb_query(folder, extract_sql.EXTRACT_COUNTRIES),
            "net_migration": run_duckdb_query(
                folder, extract_sql.EXTRACT_NET_MIGRATION
            ),
            "demographics": run_duckdb_query(folder, extract_sql.EXTRACT_DEMOGRAPHICS),
            "stock": deliveries.extract_stock_files(folder),
            "population": deliveries.extract_population_files(folder),
            "incidents": deliveries.extract_incident_files(folder),
            "wide_indicator": deliveries.extract_wide_indicator(folder),
            "survey": deliveries.parse_survey_codes(folder),
        }
        self.raw = {name: len(rows) for name, rows in raw.items()}
        stock_as_strings = [
            {name: str(value) for name, value in row.items() if value is not None}
            for row in raw["stock"]
        ]
        self._store(
            migrant_stock=[
                row | {"line_id": index} for index, row in enumerate(stock_as_strings)
            ],
            survey_answers=[
                row | {"answer_id": index} for index, row in enumerate(raw["survey"])
            ],
            incident_reports=[
                row | {"report_id": index} for index, row in enumerate(raw["incidents"])
            ],
        )

    def _clean(self):
        kind_counts = Counter(
            entry["kind"] for entry in self._tables["catalog_entries"]
        )
        self.clean = {
            kind: kind_counts[kind] for kind in CATALOG_TABLES if kind != "region"
        }
        for name in ("countries", "stock", "demographics", "survey", "incidents"):
            self.clean[name] = len(
                run_duckdb_query(
                    self._folder, getattr(clean_sql, f"CLEAN_{name.upper()}")
                )
            )
        self.clean["derived_risks"] = len(
            run_duckdb_query(self._folder, clean_sql.DERIVE_RISKS)
        )
        self.clean["statistics"] = len(clean_statistics(self._folder))

    def _load(self):
        countries = run_duckdb_query(self._folder, load_sql.LOAD_GEOGRAPHY)
        regions = {
            row["region"].lower()
            for row in run_duckdb_query(self._folder, clean_sql.CLEAN_COUNTRIES)
            if len(row["region"]) <= 100
        }
        entries = [
            row | {"entry_id": row["new_id"], "parent_id": row["category_id"]}
            for row in run_duckdb_query(self._folder, load_sql.LOAD_CATALOGS)
        ]
        self._store(countries=countries, catalog_entries=entries)
        statistics = [
            row | {"id": index}
            for index, row in enumerate(load_statistics(self._folder))
            if row["country_id"]
        ]
        migrants = run_duckdb_query(self._folder, load_sql.LOAD_SURVEY_MIGRATIONS)
        migrations = [row for row in migrants if row["migration_id"]]
        self._store(
            global_statistics=statistics, migrants=migrants, migrations=migrations
        )
        derived_risks = run_duckdb_query(
            self._folder, f"SELECT * FROM ({load_sql.LOAD_RISKS}) WHERE derived"
        )
        risk_links = run_duckdb_query(self._folder, load_sql.LOAD_RISK_LINKS)
        impact_links = run_duckdb_query(
            self._folder, f"SELECT * FROM ({load_sql.LOAD_IMPACT_LINKS}) WHERE linked"
        )
        self._store(
            catalog_entries=entries
            + [
                (row["risk_id"], "risk", row["description"], row["type"])
                for row in derived_risks
            ],
            migration_links=[
                (0, "risk", row["migration_id"], row["risk_id"]) for row in risk_links
            ]
            + [
                (0, "impact", row["migration_id"], row["impact_id"])
                for row in impact_links
            ],
        )

        row_counts = {
            table: sum(entry["kind"] == kind for entry in entries)
            for kind, table in CATALOG_TABLES.items()
        }
        row_counts["periods"] += len(
            {
                row["period_id"]
                for row in migrants
                if row["period_id"] > row_counts["periods"]
            }
        )
        row_counts["risks"] += len(derived_risks)
        row_counts |= {
            "regions": len(regions),
            "countries": len(countries),
            "global_statistics": len(statistics),
        }
        row_counts |= {"migrants": len(migrants), "migrations": len(migrations)}
        row_counts |= {
            "migration_risk": len(risk_links),
            "migration_impact": len(impact_links),
        }
        self.warehouse = row_counts | {
            "audit": sum(row_counts.values()) + len(migrations)
        }


def incremental_refresh(folder):
    """Return all statistics after upserting the source data in ``folder`` into its existing warehouse."""
    countries = read_table(folder, "countries")
    existing_codes = {(row["iso_code"] or "").strip().upper() for row in countries} - {
        ""
    }
    existing_names = {row["name"].strip().lower() for row in countries}
    for row in sorted(
        run_duckdb_query(folder, load_sql.LOAD_GEOGRAPHY), key=itemgetter("country_id")
    ):
        if (
            row["iso_code"] not in existing_codes
            and row["name"].lower() not in existing_names
        ):
            countries.append(
                row
                | {
                    "country_id": max(
                        (country["country_id"] for country in countries), default=0
                    )
                    + 1
                }
            )
    stock_rows = deliveries.extract_stock_files(folder)
    stock_rows = [
        {name: str(value) for name, value in row.items() if value is not None}
        for row in stock_rows
    ]
    tables = {
        name: read_table(folder, name) for name in ("api_responses", "source_files")
    }
    tables |= {
        "countries": countries,
        "migrant_stock": [
            row | {"line_id": index} for index, row in enumerate(stock_rows)
        ],
    }
    with TemporaryDirectory() as scratch_dir:
        matched_rows = [
            row
            for row in load_statistics(write_tables(scratch_dir, **tables))
            if row["country_id"]
        ]
    dedup_key = itemgetter("feed", "country_id", "year")
    merge_key = itemgetter("country_id", "year", "source")
    incoming_rows = {
        dedup_key(row): row
        for row in sorted(matched_rows, key=itemgetter("total_migrants"))
    }

    target_rows = [
        row | {"feed": None, "action": "untouched"}
        for row in read_table(folder, "global_statistics")
    ]
    feeds_by_id = {
        row["statistic_id"]: row["feed"]
        for row in read_table(folder, "statistic_feeds")
    }
    candidates = defaultdict(list)
    last_id = max((row["id"] for row in target_rows), default=0)
    for row in sorted(target_rows, key=itemgetter("id")):
        candidates[merge_key(row), feeds_by_id.get(row["id"])].append(row)
    for (feed, _, _), incoming in sorted(incoming_rows.items()):
        values = {
            name: incoming[name]
            for name in (
                "country_id",
                "year",
                "source",
                "total_migrants",
                "world_percentage",
            )
        }
        if (
            matches := candidates[merge_key(incoming), feed]
            or candidates[merge_key(incoming), None]
        ):
            row = matches.pop()
            row.update(
                values,
                feed=feed,
                action="confirmed" if row | values == row else "restated",
            )
        else:
            target_rows.append(
                values
                | {"id": (last_id := last_id + 1), "feed": feed, "action": "inserted"}
            )
    return target_rows
