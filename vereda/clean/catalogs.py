"""The static catalogs: periods, levels, motive categories, motives, risks and impacts."""

from pyspark.sql import DataFrame, SparkSession

from vereda.operators.frames import create_literal_df
from vereda.sources.tables import SCHEMAS
from vereda.vocabulary import (
    FIRST_YEAR,
    LAST_YEAR,
    SEED_IMPACTS,
    SEED_LEVELS,
    SEED_MOTIVES,
    SEED_RISKS,
)

# Regions are excluded because they are derived from the country data.
STATIC_KINDS = ("period", "level", "category", "motive", "risk", "impact")


def build_seed_entries(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogs as a DataFrame with the ``catalog_entries`` schema."""
    entries = []

    def add_entry(
        kind: str, name=None, entry_type=None, year=None, parent_id=None
    ) -> int:
        entries.append((len(entries) + 1, kind, name, entry_type, year, parent_id))
        return len(entries)

    for year in range(FIRST_YEAR, LAST_YEAR + 1):
        add_entry("period", year=year)
    for level in SEED_LEVELS:
        add_entry("level", level)
    for category, motives in SEED_MOTIVES.items():
        category_id = add_entry("category", category)
        for motive in motives:
            add_entry("motive", motive, parent_id=category_id)
    for kind, names_by_type in {"risk": SEED_RISKS, "impact": SEED_IMPACTS}.items():
        for entry_type, names in names_by_type.items():
            for name in names:
                add_entry(kind, name, entry_type)
    return create_literal_df(spark, entries, SCHEMAS["catalog_entries"])
