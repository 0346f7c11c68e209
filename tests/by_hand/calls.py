"""Reference implementation that replays change calls sequentially against in-memory tables."""

from collections import Counter
from itertools import count

from tests.support import read_table
from vereda.vocabulary import SEXES, STATUSES

PRIMARY_KEYS = {
    "countries": "country_id",
    "catalog_entries": "entry_id",
    "migrants": "migrant_id",
    "migrations": "migration_id",
    "migration_links": "link_id",
}
MAX_NAME_LENGTHS = {
    "region": 100,
    "category": 100,
    "motive": 150,
    "risk": 250,
    "impact": 250,
}

MIGRATION_PROCS = ("create_migration", "update_migration", "delete_migration")
AUDITED_PROCS = (
    *MIGRATION_PROCS,
    *("create_migrant", "update_migrant", "delete_migrant"),
    *("create_migration_risk", "create_migration_impact"),
)


class SequentialReplay:
    """Replay calls to the given procedures and expose the resulting ``tables``, ``audit`` and country ``outcomes``."""

    def __init__(self, folder, procs):
        self.tables = {
            name: {row[key]: row for row in read_table(folder, name)}
            for name, key in PRIMARY_KEYS.items()
        }
        self._stored = {name: set(rows) for name, rows in self.tables.items()}
        self._new_ids = {
            name: count(max(rows, default=0) + 1) for name, rows in self.tables.items()
        }
        self.audit = []
        self.outcomes = []
        self.renames = Counter()
        calls = {
            call["call_id"]: call
            for call in read_table(folder, "change_calls")
            if call["proc"] in procs
        }
        for _, self.call in sorted(calls.items()):
            getattr(self, self.call["proc"])(**self.call)

    def rows(self, table):
        return list(self.tables[table].values())

    def _reach(self, table, row_id):
        return self.tables[table].get(row_id) if row_id in self._stored[table] else None

    def _is(self, kind, entry_id):
        return self.tables["catalog_entries"].get(entry_id, {}).get("kind") == kind

    def _any(self, table, **values):
        (first_column, first_value), filters = (
            next(iter(values.items())),
            values.items(),
        )
        return any(
            row[first_column] == first_value and filters <= row.items()
            for row in self.tables[table].values()
        )

    def _log(self, table, row_id, action):
        self.audit.append(
            {
                "audit_id": len(self.audit) + 1,
                "affected_table": table,
                "affected_id": row_id,
                "action_type": action,
            }
            | {
                "call_id": self.call["call_id"],
                "action_timestamp": self.call["called_at"],
                "db_user": self.call["db_user"],
            }
        )

    def _insert(self, table, affected_table=None, **values):
        row_id = next(self._new_ids[table])
        self.tables[table][row_id] = {PRIMARY_KEYS[table]: row_id, **values}
        self._log(affected_table or table, row_id, "Insert")
        return row_id

    def _update(self, table, row_id, **values):
        if row := self._reach(table, row_id):
            row.update(values)
            self._log(table, row_id, "Update")

    def _delete(self, table, row_id):
        if self._reach(table, row_id):
            del self.tables[table][row_id]
            self._log(table, row_id, "Delete")

    def _sound(self, age, level_id):
        return (age or 0) >= 0 and (level_id is None or self._is("level", level_id))

    def create_migrant(self, age, sex, country_id, level_id, called_at, **_):
        if (
            sex in SEXES
            and self._sound(age, level_id)
            and (country_id is None or self._reach("countries", country_id))
        ):
            foreign_keys = {
                "origin_country_id": country_id,
                "socioeconomic_level_id": level_id,
            }
            self._insert(
                "migrants", age=age, sex=sex, created_at=called_at, **foreign_keys
            )

    def update_migrant(self, migrant_id, age, level_id, **_):
        if self._sound(age, level_id):
            self._update(
                "migrants", migrant_id, age=age, socioeconomic_level_id=level_id
            )

    def delete_migrant(self, migrant_id, **_):
        if not self._any("migrations", migrant_id=migrant_id):
            self._delete("migrants", migrant_id)

    def create_migration(self, migrant_id, country_id, motive_id, period_id, **_):
        unique_key = {
            "migrant_id": migrant_id,
            "destination_country_id": country_id,
            "period_id": period_id,
        }
        fk_checks = [
            self._reach("migrants", migrant_id),
            self._reach("countries", country_id),
        ]
        fk_checks += [self._is("motive", motive_id), self._is("period", period_id)]
        if all(fk_checks) and not self._any("migrations", **unique_key):
            self._insert(
                "migrations",
                motive_id=motive_id,
                migration_status="In transit",
                **unique_key,
            )

    def update_migration(self, migration_id, migration_status, **_):
        if migration_status in (None, *STATUSES):
            self._update("migrations", migration_id, migration_status=migration_status)

    def delete_migration(self, migration_id, **_):
        if not self._any("migration_links", migration_id=migration_id):
            self._delete("migrations", migration_id)

    def _link(self, **link):
        parents_exist = self._reach("migrations", link["migration_id"]) and self._is(
            link["kind"], link["entry_id"]
        )
        if parents_exist and not self._any("migration_links", **link):
            self._insert("migration_links", f"migration_{link['kind']}", **link)

    def create_migration_risk(self, migration_id, entry_id, **_):
        self._link(migration_id=migration_id, entry_id=entry_id, kind="risk")

    def create_migration_impact(self, migration_id, entry_id, **_):
        self._link(migration_id=migration_id, entry_id=entry_id, kind="impact")

    def create_country(self, call_id, name, iso_code, entry_id, **_):
        def is_duplicate(column, value):
            existing = (row[column] for row in self.rows("countries"))
            return value is not None and any(
                other is not None and other.lower() == value.lower()
                for other in existing
            )

        outcome, country_id = "inserted", None
        if (
            name is None
            or len(name) > 150
            or len(iso_code or "") > 10
            or not (entry_id is None or self._is("region", entry_id))
        ):
            outcome = "invalid"
        elif is_duplicate("name", name) or is_duplicate("iso_code", iso_code):
            outcome = "duplicate"
        else:
            country_id = self._insert(
                "countries", name=name, iso_code=iso_code, region_id=entry_id
            )
        self.outcomes.append(
            {
                "call_id": call_id,
                "name": name,
                "iso_code": iso_code,
                "outcome": outcome,
                "country_id": country_id,
            }
        )

    def update_entry(self, entry_id, name, **_):
        kind = self.tables["catalog_entries"].get(entry_id, {}).get("kind")
        if (
            kind not in MAX_NAME_LENGTHS
            or name is None
            or len(name) > MAX_NAME_LENGTHS[kind]
        ):
            return
        other_names = [
            row["name"]
            for row in self.rows("catalog_entries")
            if row["kind"] == kind and row["entry_id"] != entry_id
        ]
        if kind not in ("region", "category") or name.lower() not in [
            other_name.lower() for other_name in other_names if other_name is not None
        ]:
            self._update("catalog_entries", entry_id, name=name)
            self.renames[entry_id] += 1

    def delete_entry(self, entry_id, **_):
        kind = self.tables["catalog_entries"].get(entry_id, {}).get("kind")
        is_referenced = {
            "region": lambda: self._any("countries", region_id=entry_id),
            "category": lambda: self._any(
                "catalog_entries", parent_id=entry_id, kind="motive"
            ),
            "motive": lambda: self._any("migrations", motive_id=entry_id),
        }.get(kind, lambda: self._any("migration_links", entry_id=entry_id, kind=kind))
        if kind in MAX_NAME_LENGTHS and not is_referenced():
            self._delete("catalog_entries", entry_id)
