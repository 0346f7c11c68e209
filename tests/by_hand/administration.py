"""Row-by-row Python reference implementations of the admin procedures and the constraint-enforcing load."""

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from itertools import count

from tests.support import read_table

MAX_NAME_LENGTHS = {
    "region": 100,
    "level": 100,
    "category": 100,
    "motive": 150,
    "risk": 250,
    "impact": 250,
}
ALLOWED_TYPES = {
    "risk": ("Physical", "Legal", "Economic", "Social"),
    "impact": ("Social", "Economic"),
}
UNIQUE_KINDS = ("region", "level", "category")


def calls(folder, *procs):
    calls_by_id = {
        call["call_id"]: call
        for call in read_table(folder, "admin_calls")
        if call["proc"] in procs
    }
    return [calls_by_id[call_id] for call_id in sorted(calls_by_id)]


def read_rows_by_key(folder, table):
    return dict(
        sorted((next(iter(row.values())), row) for row in read_table(folder, table))
    )


def first_matching_condition(**conditions):
    return next((name for name, is_met in conditions.items() if is_met), None)


def exceeds_max_length(text, max_length):
    return text is not None and len(text) > max_length


def maintain_countries(folder):
    names = {
        key: row["name"] for key, row in read_rows_by_key(folder, "countries").items()
    }
    fk_prefixes = {
        "migrants": "origin_",
        "migrations": "destination_",
        "global_statistics": "",
    }
    ref_counts = Counter(
        row[f"{prefix}country_id"]
        for table, prefix in fk_prefixes.items()
        for row in read_table(folder, table)
    )
    for call in calls(folder, "update_country", "delete_country"):
        key, name, old_name = (
            call["country_id"],
            call["name"],
            names.get(call["country_id"]),
        )
        if key not in names:
            outcome = "not_found"
        elif call["proc"] == "delete_country":
            outcome = "referenced" if ref_counts[key] else "deleted"
        elif name is None or exceeds_max_length(name, 150):
            outcome = "bad_name"
        elif any(
            other_key != key and other_name.lower() == name.lower()
            for other_key, other_name in names.items()
        ):
            outcome = "duplicate"
        else:
            outcome, names[key] = "renamed", name
        if outcome == "deleted":
            del names[key]
        result = {
            "outcome": outcome,
            "old_name": old_name,
            "blocking_rows": ref_counts[key] * (outcome == "referenced"),
        }
        yield {
            "call_id": call["call_id"],
            "proc": call["proc"],
            "country_id": key,
            **result,
        }


def insert_catalog_entries(folder):
    entries = read_rows_by_key(folder, "catalog_entries")
    existing_names = {
        (row["kind"], row["name"].lower())
        for row in entries.values()
        if row["name"] is not None
    }
    new_ids = count(max(entries, default=0) + 1)
    for call in calls(
        folder, *(f"create_{kind}" for kind in (*MAX_NAME_LENGTHS, "period"))
    ):
        kind = call["proc"].removeprefix("create_")
        name = call["name"] if kind != "period" else None
        parent_id = call["entry_id"] if kind == "motive" else None
        outcome = first_matching_condition(
            bad_name=kind != "period"
            and (name is None or exceeds_max_length(name, MAX_NAME_LENGTHS[kind])),
            bad_type=kind in ALLOWED_TYPES and call["type"] not in ALLOWED_TYPES[kind],
            bad_year=kind == "period" and call["year"] not in range(1901, 2156),
            bad_category=parent_id is not None
            and entries.get(parent_id, {}).get("kind") != "category",
            duplicate=kind in UNIQUE_KINDS
            and (kind, (name or "").lower()) in existing_names,
            inserted=True,
        )
        if outcome == "inserted":
            existing_names.add((kind, (name or "").lower()))
        yield {
            "call_id": call["call_id"],
            "kind": kind,
            "outcome": outcome,
            "entry_id": next(new_ids) if outcome == "inserted" else None,
            "name": name,
            "type": call["type"] if kind in ALLOWED_TYPES else None,
            "year": call["year"] if kind == "period" else None,
            "parent_id": parent_id,
        }


def insert_statistics(folder):
    countries = read_rows_by_key(folder, "countries")
    new_ids = count(max(read_rows_by_key(folder, "global_statistics"), default=0) + 1)
    for call in calls(folder, "create_statistic"):
        percentage = call["world_percentage"] and call["world_percentage"].quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        outcome = first_matching_condition(
            bad_year=call["year"] not in range(1901, 2156),
            bad_country=call["country_id"] not in countries,
            bad_percentage=abs(percentage or 0) >= 1000,
            bad_source=exceeds_max_length(call["source"], 100),
            inserted=True,
        )
        key, percentage = (
            (next(new_ids), percentage) if outcome == "inserted" else (None, None)
        )
        passthrough = {
            name: call[name]
            for name in ("call_id", "year", "country_id", "total_migrants", "source")
        }
        yield {
            **passthrough,
            "outcome": outcome,
            "id": key,
            "world_percentage": percentage,
        }


def read_records(folder):
    entries = read_rows_by_key(folder, "catalog_entries")
    periods = {
        row["year"]: row
        for row in reversed(entries.values())
        if row["kind"] == "period"
    }
    lookups = {
        "read_country": ("country_id", read_rows_by_key(folder, "countries")),
        "read_migration": ("migration_id", read_rows_by_key(folder, "migrations")),
        "read_statistic": (
            "statistic_id",
            read_rows_by_key(folder, "global_statistics"),
        ),
        "read_period": ("year", periods | {None: {}}),
    }
    for kind in ("region", "category", "motive", "risk", "impact"):
        lookups[f"read_{kind}"] = "entry_id", {
            key: row for key, row in entries.items() if row["kind"] == kind
        }
    columns = """name iso_code region_id type year parent_id migrant_id destination_country_id motive_id period_id
        migration_status country_id total_migrants world_percentage source""".split()
    for call in calls(folder, *lookups):
        key_column, rows = lookups[call["proc"]]
        row = rows.get(call[key_column], {})
        result = {
            "row_id": next(iter(row.values()), None),
            **{column: row.get(column) for column in columns},
        }
        yield {"call_id": call["call_id"], "proc": call["proc"], **result}


def quarantine_warehouse(folder):
    is_loaded, seen_keys, quarantined = {}, set(), []

    def load_row(table, kind, key, is_invalid, foreign_keys, *unique_values):
        parents_loaded = [
            is_loaded.get(reference)
            for reference in foreign_keys.items()
            if reference[1] is not None
        ]
        unique_keys = {
            (kind, index, str(value).lower())
            for index, value in enumerate(unique_values)
            if value is not None
        }
        reason = first_matching_condition(
            invalid=is_invalid,
            dangling=None in parents_loaded,
            orphaned=False in parents_loaded,
            duplicate=unique_keys & seen_keys,
        )
        is_loaded[kind, key] = reason is None
        if reason:
            quarantined.append({"table_name": table, "row_id": key, "reason": reason})
        else:
            seen_keys.update(unique_keys)

    for key, row in sorted(
        read_rows_by_key(folder, "catalog_entries").items(),
        key=lambda item: item[1]["kind"] == "motive",
    ):
        kind, name = row["kind"], row["name"]
        is_invalid = kind in MAX_NAME_LENGTHS and (
            name is None or exceeds_max_length(name, MAX_NAME_LENGTHS[kind])
        )
        is_invalid |= (
            kind in ALLOWED_TYPES and row["type"] not in ALLOWED_TYPES[kind]
        ) or (kind == "period" and row["year"] is None)
        foreign_key = {"category": row["parent_id"]} if kind == "motive" else {}
        load_row(
            "catalog_entries",
            kind,
            key,
            is_invalid,
            foreign_key,
            name if kind in UNIQUE_KINDS else None,
        )
    for key, row in read_rows_by_key(folder, "countries").items():
        is_invalid = exceeds_max_length(row["name"], 150) or exceeds_max_length(
            row["iso_code"], 10
        )
        load_row(
            "countries",
            "country",
            key,
            is_invalid,
            {"region": row["region_id"]},
            row["name"],
            row["iso_code"],
        )
    for key, row in read_rows_by_key(folder, "global_statistics").items():
        load_row(
            "global_statistics",
            "statistic",
            key,
            exceeds_max_length(row["source"], 100),
            {"country": row["country_id"]},
        )
    for key, row in read_rows_by_key(folder, "migrants").items():
        foreign_keys = {
            "country": row["origin_country_id"],
            "level": row["socioeconomic_level_id"],
        }
        is_invalid = (row["age"] or 0) < 0 or row["sex"] not in (
            "Male",
            "Female",
            "Other",
        )
        load_row("migrants", "migrant", key, is_invalid, foreign_keys)
    for key, migrant_id, country_id, motive_id, period_id, status in map(
        dict.values, read_rows_by_key(folder, "migrations").values()
    ):
        is_invalid = status not in (
            "In transit",
            "Established",
            "Returned",
            "Deported",
            None,
        )
        foreign_keys = {
            "migrant": migrant_id,
            "country": country_id,
            "motive": motive_id,
            "period": period_id,
        }
        load_row(
            "migrations",
            "migration",
            key,
            is_invalid,
            foreign_keys,
            (migrant_id, country_id, period_id),
        )
    for key, kind, migration_id, entry_id in map(
        dict.values, read_rows_by_key(folder, "migration_links").values()
    ):
        load_row(
            "migration_links",
            "link",
            key,
            False,
            {"migration": migration_id, kind: entry_id},
            (migration_id, entry_id),
        )
    return quarantined
