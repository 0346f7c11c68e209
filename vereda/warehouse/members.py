"""Look up dimension members by label. Duplicate labels resolve to the member with the highest id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.functions.text import normalize_name, trim_whitespace
from vereda.operators.frames import union_tagged
from vereda.vocabulary import DEFAULT_LEVEL, DEFAULT_MOTIVE, HOME_COUNTRY
from vereda.warehouse.model import Warehouse


def get_destination_names(warehouse: Warehouse) -> DataFrame:
    """Return country ids and names, aliased as destination columns."""
    return (
        warehouse["countries"]
        .select("country_id", "name")
        .toDF("destination_country_id", "destination_country")
    )


def build_id_lookup(dimension_df: DataFrame, label: Column) -> DataFrame:
    """Build a lookup from ``label`` to ``member_id``, using the highest id in the first column."""
    return dimension_df.groupBy(label.alias("label")).agg(
        F.max(dimension_df.columns[0]).alias("member_id")
    )


def build_country_lookup(warehouse: Warehouse) -> DataFrame:
    return build_id_lookup(warehouse["countries"], normalize_name("name"))


def build_level_lookup(warehouse: Warehouse) -> DataFrame:
    return build_id_lookup(
        warehouse["socioeconomic_levels"], trim_whitespace("description")
    )


def build_motive_lookup(warehouse: Warehouse) -> DataFrame:
    return build_id_lookup(warehouse["motives"], trim_whitespace("name"))


def get_default_ids(warehouse: Warehouse) -> dict[str, int | None]:
    """Return the fallback ids for an unknown ``country``, ``level`` or ``motive``; None if a default is missing."""
    defaults = {
        "country": build_country_lookup(warehouse).filter(
            F.col("label") == HOME_COUNTRY.lower()
        ),
        "level": build_level_lookup(warehouse).filter(F.col("label") == DEFAULT_LEVEL),
        "motive": build_motive_lookup(warehouse).filter(
            F.col("label") == DEFAULT_MOTIVE
        ),
    }
    return dict.fromkeys(defaults) | dict(
        union_tagged(defaults, "dimension").drop("label").collect()
    )
