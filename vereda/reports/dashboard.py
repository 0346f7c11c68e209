"""Build the chart tables and headline answer for each of the five dashboard pages."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vereda.concurrency import map_concurrently
from vereda.functions.numbers import percent
from vereda.operators.frames import as_schema, create_literal_df, union_tagged
from vereda.reports import countries, motives, origins, pair, risks
from vereda.reports.countries import DEFAULT_FOCUS, YearRange
from vereda.reports.sources import ExportedViews
from vereda.storage.editions import new_edition
from vereda.storage.scratch import stage
from vereda.vocabulary import (
    ATOMIC_RISKS,
    FIRST_YEAR,
    HOME_COUNTRY,
    LAST_YEAR,
    PEER_COUNTRY,
)

ANSWER_SCHEMA = "leader string, total bigint, share double, members bigint"
EXPORT_REPORT_SCHEMA = "view_name string, state string"


@dataclass(frozen=True)
class Filters:
    """Dashboard filters. ``countries`` selects both the origin countries and the focus country's peers."""

    category: str | None = None
    countries: Sequence[str] | None = None
    minimum: int | None = None
    risks: Sequence[str] = ()
    years: YearRange | None = None


class Page(NamedTuple):
    """Data for one page. ``answer`` has at most one row, and its columns match ``ANSWER_SCHEMA`` by position."""

    answer: DataFrame
    tables: dict[str, DataFrame]


def _top_ranked_answer(df: DataFrame, name_col: str, measure_col: str) -> DataFrame:
    """Compute the headline answer for a ranking page. Ties are broken by name, ascending with nulls last."""
    value = F.coalesce(measure_col, F.lit(0))
    top_name = F.min_by(name_col, F.struct(-value, F.col(name_col).isNull(), name_col))
    share = percent(F.max(value), F.sum(value), otherwise=0.0)
    return df.agg(
        top_name, F.sum(value).alias("total"), share, F.count_distinct(name_col)
    ).dropna(subset="total")


def motives_page(views: ExportedViews, filters: Filters) -> Page:
    filtered = (
        views.motives
        if filters.category is None
        else views.motives.filter(F.col("category") == filters.category)
    )
    tables = {
        "categories": motives.category_highlights(views.motives),
        "ranking": motives.ranking(views.motives, filters.category),
    }
    return Page(_top_ranked_answer(filtered, "motive", "total_migrations"), tables)


def world_page(views: ExportedViews, filters: Filters) -> Page:
    series = stage(
        countries.filter_years(
            countries.country_series(views.statistics), filters.years
        )
    )
    tables = {
        "overview": countries.focus_overview(series, DEFAULT_FOCUS),
        "ranking": countries.yearly_ranking(series),
        "leaders": countries.top_n_by_year(series, countries.DEFAULT_TOP_N),
        "focus": countries.focus_by_year(series, DEFAULT_FOCUS),
        "peers": countries.focus_and_peers(
            series, DEFAULT_FOCUS, filters.countries, countries.DEFAULT_PEER_COUNT
        ),
    }
    return Page(
        tables["overview"].select(
            F.lit(None), "cumulative_total", "default_share", "countries"
        ),
        tables,
    )


def origins_page(views: ExportedViews, filters: Filters) -> Page:
    filtered = views.origins
    if filters.countries is not None:
        filtered = filtered.filter(
            F.col("origin_country").isin(list(filters.countries))
        )
    if filters.minimum is not None:
        filtered = filtered.filter(
            F.coalesce("total_migrants", F.lit(0)) >= filters.minimum
        )
    ranked = origins.origin_totals(filtered)
    tracked = (
        ranked.filter(F.col("position") <= origins.TRACKED_ORIGINS_COUNT)
        if filters.countries is None
        else ranked
    )
    tables = {
        "ranking": origins.with_highlights(
            ranked, origins.TOP_ORIGINS_COUNT, PEER_COUNTRY
        ),
        "map": origins.map_values(ranked, filters.minimum, log=True),
        "evolution": origins.origin_statistics(
            views.statistics, tracked, filters.years
        ).drop("id"),
    }
    return Page(
        _top_ranked_answer(filtered, "origin_country", "total_migrants"), tables
    )


def risks_page(views: ExportedViews, filters: Filters) -> Page:
    tables = {
        "highlights": risks.highlights(views.risks),
        "atoms": risks.atom_totals(views.risks, filters.risks),
        "labels": risks.filter_risk_labels(
            views.risks, filters.risks, mode=None, ascending=False
        ),
    }
    answer = tables["highlights"].select(
        "top_risk", "total_cases", "combined_share", F.lit(len(ATOMIC_RISKS))
    )
    return Page(answer.filter(F.lit(not views.risks.isEmpty())), tables)


def pair_page(views: ExportedViews, filters: Filters) -> Page:
    statistics = stage(
        pair.pair_statistics(
            views.statistics, HOME_COUNTRY, PEER_COUNTRY, filters.years
        )
    )
    series = pair.pair_series(statistics)
    tables = {
        "headline": pair.headline(
            statistics,
            pair.asylum_total_subquery(views.origins, PEER_COUNTRY),
            filters.years,
        ),
        "evolution": pair.evolution(series),
        "gap": pair.yearly_gap(statistics, filters.years),
        "matrix": countries.pivot_by_year(
            series, "side", filters.years or (FIRST_YEAR, LAST_YEAR)
        ),
        "summary": countries.summary(series, "side"),
        "risks": pair.risk_profile(
            statistics, risks.atom_totals(views.risks, filters.risks), scaled=True
        ),
    }
    summed_headline = tables["headline"].filter(F.col("combine") == "sum")
    return Page(
        summed_headline.select(
            "larger", "focus_total", "focus_share", "years_compared"
        ),
        tables,
    )


PAGES: dict[str, Callable[[ExportedViews, Filters], Page]] = {
    "motives": motives_page,
    "world": world_page,
    "origins": origins_page,
    "risks": risks_page,
    "pair": pair_page,
}


def publish_dashboard(
    views: ExportedViews, filters: Filters, out_dir: str | None
) -> DataFrame:
    """Publish each page's tables as ``<page>_<table>``, plus an ``export_report``, and return the headline answers.

    A page whose export is missing, empty or unreadable produces no answer and does not block the other pages.
    """
    spark = views.spark
    export_states = views.states()
    schema = as_schema(ANSWER_SCHEMA)
    with new_edition(spark, out_dir) as edition:

        def publish_page(page_name: str) -> DataFrame:
            answer, tables = PAGES[page_name](views, filters)
            edition.write(
                csv={
                    f"{page_name}_{table_name}": df for table_name, df in tables.items()
                }
            )
            return answer.toDF(*schema.names).select(
                *(F.col(field.name).cast(field.dataType) for field in schema)
            )

        answers = union_tagged(map_concurrently(spark, PAGES, publish_page), "page")
        edition.write(
            csv={
                "answers": answers,
                "export_report": create_literal_df(
                    spark, export_states.items(), EXPORT_REPORT_SCHEMA
                ),
            }
        )
    return edition.csv("answers", f"page string, {ANSWER_SCHEMA}")
