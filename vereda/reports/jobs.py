"""Report jobs. ``data_dir`` points to the stored warehouse, a shared copy of one, or the output of a refresh.

Dashboard filters are passed as keyword arguments. When ``exports_dir`` is set, a job computes its metrics from
the CSV files written there by ``export_views`` and does not read any warehouse tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.changes.replay import replay_calls, with_pending_audit
from vereda.operators.frames import create_literal_df, union_tagged
from vereda.reports import (
    countries,
    dashboard,
    flows,
    live_views,
    motives,
    origins,
    pair,
    publishing,
    risks,
    views,
)
from vereda.reports.countries import DEFAULT_FOCUS, YearRange
from vereda.reports.sources import ExportedViews, PageInputs, get_page_inputs
from vereda.sources.tables import Tables
from vereda.storage.catalog import SharedTables
from vereda.storage.editions import publish
from vereda.storage.scratch import new_scratch_path
from vereda.vocabulary import (
    ATOMIC_RISKS,
    FIRST_YEAR,
    HOME_CODE,
    HOME_COUNTRY,
    LAST_YEAR,
    PEER_COUNTRY,
)
from vereda.warehouse import sharing
from vereda.warehouse.model import Warehouse


def top_motives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count migrations by motive and category, across all destinations."""
    return views.motives(Warehouse.open(spark, data_dir))


def motives_to_destination(
    spark: SparkSession, data_dir: str, destination: str = HOME_CODE
) -> DataFrame:
    """Count the migrations to one destination by motive and category."""
    return views.motives(Warehouse.open(spark, data_dir), destination)


def origins_to_destination(
    spark: SparkSession, data_dir: str, destination: str = HOME_CODE
) -> DataFrame:
    """Count the migrations to one destination by the migrant's country and region of origin."""
    return views.migrant_origins(Warehouse.open(spark, data_dir), destination)


def origin_countries(
    spark: SparkSession, data_dir: str, home: str = HOME_COUNTRY
) -> DataFrame:
    """Sum asylum statistics by country, excluding the home country."""
    return views.asylum_origins(Warehouse.open(spark, data_dir), home)


def international_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all statistics with their country names and codes."""
    return views.comparison(Warehouse.open(spark, data_dir))


def migrant_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by risk, across all migrations."""
    return views.risks(Warehouse.open(spark, data_dir))


def risks_to_destination(
    spark: SparkSession, data_dir: str, destination: str = HOME_CODE
) -> DataFrame:
    """Count cases by risk for migrations to one destination."""
    return views.risks(Warehouse.open(spark, data_dir), destination)


def impact_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each social or economic impact, across all migrations."""
    return views.impacts(Warehouse.open(spark, data_dir))


def impacts_to_destination(
    spark: SparkSession, data_dir: str, destination: str = HOME_CODE
) -> DataFrame:
    """Count occurrences of each impact for migrations to one destination."""
    return views.impacts(Warehouse.open(spark, data_dir), destination)


def demographic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count migrations by the sex and socioeconomic level of the migrant."""
    return views.demographics(Warehouse.open(spark, data_dir)).drop("average_age")


def demographics_to_destination(
    spark: SparkSession, data_dir: str, destination: str = HOME_CODE
) -> DataFrame:
    """Count the migrations to one destination by sex and socioeconomic level, with the average age."""
    return views.demographics(Warehouse.open(spark, data_dir), destination)


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count migrations by year and destination."""
    return views.yearly_trends(Warehouse.open(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of migration statuses for each destination and year."""
    return views.status_distribution(Warehouse.open(spark, data_dir))


def _load_warehouse_with_audit(spark: SparkSession, data_dir: str) -> Warehouse:
    """Load the published warehouse, falling back to the stored one with an audit log derived from its logged calls."""
    return Warehouse.published(spark, data_dir) or with_pending_audit(
        Tables(spark, data_dir)
    )


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count audit records by table and action, with the latest timestamp for each."""
    return views.audit_summary(_load_warehouse_with_audit(spark, data_dir))


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the nine report views for SQL queries, extend six for the dashboard, and return their sizes."""
    return publishing.publish_and_verify(_load_warehouse_with_audit(spark, data_dir))


def share_live_views(
    spark: SparkSession,
    data_dir: str,
    name: str = sharing.DEFAULT_SHARED_NAME,
    location: str | None = None,
) -> DataFrame:
    """Share the stored warehouse and its nine views as database ``name``, then apply pending changes to that copy.

    Returns view metrics ``before`` and ``after`` the changes, queried by view name from a new session each time.
    """

    def collect_view_metrics(stage: str) -> list[tuple]:
        return [
            (stage, *row)
            for row in live_views.measure_views(spark.newSession(), name).collect()
        ]

    tables = Tables(spark, data_dir)
    shared = SharedTables(spark, name, location or new_scratch_path(spark, "shared"))
    warehouse = Warehouse.of_tables(tables)
    sharing.share(warehouse.replacing(audit=warehouse["audit"].limit(0)), shared)
    live_views.publish_live_views(shared)
    metrics_before = collect_view_metrics("before")
    sharing.write_changes(
        shared, [changes.settled() for changes in replay_calls(tables)]
    )
    schema = "stage string, view_name string, row_count bigint, measure_sum bigint"
    return create_literal_df(
        spark, metrics_before + collect_view_metrics("after"), schema
    )


def _get_or_create_shared_warehouse(
    spark: SparkSession, data_dir: str, location: str | None
) -> Warehouse:
    """Return the shared warehouse in ``data_dir``, or create one with the tables the flow reports need."""
    warehouse = Warehouse.open(spark, data_dir)
    if SharedTables.at(spark, data_dir):
        return warehouse
    shared = SharedTables(
        spark, "migration_flows", location or new_scratch_path(spark, "shared")
    )
    return sharing.share(
        warehouse, shared, ["migrants", "migrations", "countries", "periods"]
    )


def migration_flows(
    spark: SparkSession,
    data_dir: str,
    years: YearRange | None = None,
    location: str | None = None,
) -> DataFrame:
    """Count people, migrations and returns per year, origin and destination, on tables bucketed by migrant.

    If ``data_dir`` has no bucketed tables, they are first written to ``location``, which later runs can read.
    """
    return flows.flows(
        _get_or_create_shared_warehouse(spark, data_dir, location), years
    )


def onward_moves(
    spark: SparkSession, data_dir: str, years: YearRange | None = None
) -> DataFrame:
    """Count migrants who moved from one destination to another, by arrival year."""
    return flows.onward_moves(Warehouse.open(spark, data_dir), years)


def export_migration_views(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the motive, trend and status views as CSV from one scan of the migrations, and return their union."""
    view_dfs = views.build_migration_views(Warehouse.open(spark, data_dir))
    edition = publish(spark, out_dir, csv=view_dfs)
    exported_dfs = (
        edition.csv(name, view_dfs[name].schema).withColumnRenamed(
            "total_migrations", "total"
        )
        for name in view_dfs
    )
    return union_tagged(dict(zip(view_dfs, exported_dfs)), "view_name")


def export_views(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the six dashboard views as CSV, and return each export's status, row count and measure sum."""
    edition = publishing.export_dashboard_views(
        Warehouse.open(spark, data_dir), out_dir
    )
    is_written = F.col("view_name").isin(list(edition.written)).alias("ok")
    return publishing.measure_exports(spark, edition).select(
        "view_name", is_written, "row_count", "measure_sum"
    )


def _open_exports(
    spark: SparkSession, data_dir: str, exports_dir: str | None
) -> ExportedViews:
    export_path = (
        exports_dir
        or publishing.export_dashboard_views(
            Warehouse.open(spark, data_dir), None
        ).folder
    )
    return ExportedViews(spark, export_path)


def headline_kpis(
    spark: SparkSession, data_dir: str, exports_dir: str | None = None
) -> DataFrame:
    """Compute the dashboard's five headline KPIs from the views in ``exports_dir``, or from a new export."""
    return publishing.headline(_open_exports(spark, data_dir, exports_dir))


def dashboard_from_exports(
    spark: SparkSession,
    data_dir: str,
    exports_dir: str | None = None,
    out_dir: str | None = None,
    category: str | None = None,
    chosen: Sequence[str] | None = None,
    minimum: int | None = None,
    selected: Sequence[str] = (),
    years: YearRange | None = None,
) -> DataFrame:
    """Write the tables for all five pages from ``exports_dir`` or a new export, and return the headline answers.

    The pages are filtered by a motive ``category``, ``chosen`` countries, a ``minimum`` number of asylum seekers,
    ``selected`` atomic risks and a range of ``years``.
    """
    filters = dashboard.Filters(category, chosen, minimum, selected, years)
    return dashboard.publish_dashboard(
        _open_exports(spark, data_dir, exports_dir), filters, out_dir
    )


def motive_highlights(
    spark: SparkSession, data_dir: str, exports_dir: str | None = None
) -> DataFrame:
    """Return each motive category's share and top motive, flagging the top category and motive overall."""
    return motives.category_highlights(
        get_page_inputs(spark, data_dir, exports_dir).motives
    )


def motives_ranked(
    spark: SparkSession,
    data_dir: str,
    category: str | None = None,
    ascending: bool = False,
    exports_dir: str | None = None,
) -> DataFrame:
    """Rank the motives overall and within each category, with shares and chart labels."""
    return motives.ranking(
        get_page_inputs(spark, data_dir, exports_dir).motives, category, ascending
    )


def _load_country_series(
    spark: SparkSession,
    data_dir: str,
    exports_dir: str | None,
    years: YearRange | None = None,
) -> DataFrame:
    return countries.filter_years(
        countries.country_series(
            get_page_inputs(spark, data_dir, exports_dir).statistics
        ),
        years,
    )


def country_year_ranking(
    spark: SparkSession,
    data_dir: str,
    years: YearRange | None = None,
    exports_dir: str | None = None,
) -> DataFrame:
    """Deduplicate statistics by country and year, and rank the countries within each year."""
    return countries.yearly_ranking(
        _load_country_series(spark, data_dir, exports_dir, years)
    )


def focus_overview(
    spark: SparkSession,
    data_dir: str,
    focus: str = DEFAULT_FOCUS,
    exports_dir: str | None = None,
) -> DataFrame:
    """Return a one-row summary of the focus country's cumulative total and latest world share."""
    return countries.focus_overview(
        _load_country_series(spark, data_dir, exports_dir), focus
    )


def focus_by_year(
    spark: SparkSession,
    data_dir: str,
    focus: str = DEFAULT_FOCUS,
    years: YearRange | None = None,
    exports_dir: str | None = None,
) -> DataFrame:
    """Return the focus country's total, rank and world share by year."""
    return countries.focus_by_year(
        _load_country_series(spark, data_dir, exports_dir, years), focus
    )


def peer_evolution(
    spark: SparkSession,
    data_dir: str,
    focus: str = DEFAULT_FOCUS,
    peers: Sequence[str] | None = None,
    peer_count: int = countries.DEFAULT_PEER_COUNT,
    years: YearRange | None = None,
    exports_dir: str | None = None,
) -> DataFrame:
    """Return yearly totals for the focus country and ``peers``, which default to the top other countries by total."""
    series = _load_country_series(spark, data_dir, exports_dir)
    return countries.filter_years(
        countries.focus_and_peers(series, focus, peers, peer_count), years
    )


def top_destinations(
    spark: SparkSession,
    data_dir: str,
    count: int = countries.DEFAULT_TOP_N,
    years: YearRange | None = None,
    exports_dir: str | None = None,
) -> DataFrame:
    """Return the top ``count`` countries by total migrants for each year."""
    return countries.top_n_by_year(
        _load_country_series(spark, data_dir, exports_dir, years), count
    )


def country_year_matrix(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = (FIRST_YEAR, LAST_YEAR),
    exports_dir: str | None = None,
) -> DataFrame:
    """Pivot totals to one row per country and one column per year, for a heat map."""
    return countries.pivot_by_year(
        _load_country_series(spark, data_dir, exports_dir), "country", years
    )


def country_summary(
    spark: SparkSession,
    data_dir: str,
    years: YearRange | None = None,
    exports_dir: str | None = None,
) -> DataFrame:
    """Compute the total, mean, peak, mean world share and growth for each country."""
    return countries.summary(
        _load_country_series(spark, data_dir, exports_dir, years), "country"
    )


def origins_ranked(
    spark: SparkSession,
    data_dir: str,
    top: int = origins.TOP_ORIGINS_COUNT,
    peer: str = PEER_COUNTRY,
    exports_dir: str | None = None,
) -> DataFrame:
    """Rank origin countries, with the page's KPIs computed using each country's total as the minimum threshold."""
    return origins.with_highlights(
        origins.origin_totals(get_page_inputs(spark, data_dir, exports_dir).origins),
        top,
        peer,
    )


def origin_map(
    spark: SparkSession,
    data_dir: str,
    chosen: Sequence[str] | None = None,
    minimum: int | None = None,
    log: bool = True,
    exports_dir: str | None = None,
) -> DataFrame:
    """Compute choropleth map values for the ``chosen`` origin countries, or for all of them by default."""
    ranked = origins.origin_totals(
        get_page_inputs(spark, data_dir, exports_dir).origins, chosen
    )
    return origins.map_values(ranked, minimum, log)


def origin_evolution(
    spark: SparkSession,
    data_dir: str,
    chosen: Sequence[str] | None = None,
    top: int = origins.TRACKED_ORIGINS_COUNT,
    years: YearRange | None = None,
) -> DataFrame:
    """Return statistics from all sources for the ``chosen`` origin countries, or the ``top`` origins by default."""
    warehouse = Warehouse.open(spark, data_dir)
    ranked = origins.origin_totals(views.asylum_totals(warehouse), chosen)
    return origins.origin_statistics(
        warehouse,
        ranked.filter(F.col("position") <= top) if chosen is None else ranked,
        years,
    )


def atomic_risk_totals(
    spark: SparkSession,
    data_dir: str,
    selected: Sequence[str] = (),
    exports_dir: str | None = None,
) -> DataFrame:
    """Count cases by atomic risk, both in total and in combination with other risks."""
    return risks.atom_totals(
        get_page_inputs(spark, data_dir, exports_dir).risks, selected
    )


def risk_highlights(
    spark: SparkSession, data_dir: str, exports_dir: str | None = None
) -> DataFrame:
    """Return a one-row summary of total cases, combined-risk cases and the top atomic risk."""
    return risks.highlights(get_page_inputs(spark, data_dir, exports_dir).risks)


def risk_rows(
    spark: SparkSession,
    data_dir: str,
    selected: Sequence[str] = ATOMIC_RISKS,
    mode: str | None = None,
    ascending: bool = False,
    exports_dir: str | None = None,
) -> DataFrame:
    """Return the risk labels for the All, Single and Combined filter modes."""
    return risks.filter_risk_labels(
        get_page_inputs(spark, data_dir, exports_dir).risks, selected, mode, ascending
    )


CountryPair = tuple[str, str]
DEFAULT_PAIR = (HOME_COUNTRY, PEER_COUNTRY)


def _load_pair_statistics(
    inputs: PageInputs, sides: CountryPair, years: YearRange | None
) -> DataFrame:
    return pair.pair_statistics(inputs.statistics, *sides, years)


def pair_headline(
    spark: SparkSession,
    data_dir: str,
    sides: CountryPair = DEFAULT_PAIR,
    years: YearRange | None = None,
    exports_dir: str | None = None,
) -> DataFrame:
    """Compare two countries' totals, aggregating each year's sources by both sum and max."""
    inputs = get_page_inputs(spark, data_dir, exports_dir)
    return pair.headline(
        _load_pair_statistics(inputs, sides, years),
        pair.asylum_total_subquery(inputs.origins, sides[1]),
        years,
    )


def pair_evolution(
    spark: SparkSession,
    data_dir: str,
    sides: CountryPair = DEFAULT_PAIR,
    years: YearRange | None = None,
    exports_dir: str | None = None,
) -> DataFrame:
    """Return yearly volume, world share, running totals and growth for two countries."""
    return pair.evolution(
        pair.pair_series(
            _load_pair_statistics(
                get_page_inputs(spark, data_dir, exports_dir), sides, years
            )
        )
    )


def pair_yearly_gap(
    spark: SparkSession,
    data_dir: str,
    sides: CountryPair = DEFAULT_PAIR,
    years: YearRange | None = None,
    exports_dir: str | None = None,
) -> DataFrame:
    """Compute the yearly difference between two countries, including years with no data."""
    return pair.yearly_gap(
        _load_pair_statistics(
            get_page_inputs(spark, data_dir, exports_dir), sides, years
        ),
        years,
    )


def pair_year_matrix(
    spark: SparkSession,
    data_dir: str,
    sides: CountryPair = DEFAULT_PAIR,
    years: YearRange = (FIRST_YEAR, LAST_YEAR),
    exports_dir: str | None = None,
) -> DataFrame:
    """Pivot two countries' totals to one column per year, for a heat map."""
    series = pair.pair_series(
        _load_pair_statistics(
            get_page_inputs(spark, data_dir, exports_dir), sides, years
        )
    )
    return countries.pivot_by_year(series, "side", years)


def pair_summary(
    spark: SparkSession,
    data_dir: str,
    sides: CountryPair = DEFAULT_PAIR,
    years: YearRange | None = None,
    exports_dir: str | None = None,
) -> DataFrame:
    """Compute the total, mean, peak, mean world share and growth for each country in the pair."""
    return countries.summary(
        pair.pair_series(
            _load_pair_statistics(
                get_page_inputs(spark, data_dir, exports_dir), sides, years
            )
        ),
        "side",
    )


def pair_risk_profile(
    spark: SparkSession,
    data_dir: str,
    sides: CountryPair = DEFAULT_PAIR,
    years: YearRange | None = None,
    scaled: bool = True,
    exports_dir: str | None = None,
) -> DataFrame:
    """Estimate the peer country's cases for each atomic risk, in proportion to its migration volume."""
    inputs = get_page_inputs(spark, data_dir, exports_dir)
    return pair.risk_profile(
        _load_pair_statistics(inputs, sides, years),
        risks.atom_totals(inputs.risks),
        scaled,
    )
