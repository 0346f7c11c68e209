"""Migration risk metrics derived from the live or exported risks view.

A risk label may contain several atomic risks, in which case its cases count in full toward each one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.functions.numbers import percent, rounded_percent
from vereda.functions.text import (
    truncate_with_ellipsis,
    truncate_first_segment,
    find_terms,
)
from vereda.vocabulary import ATOMIC_RISKS

ATOM_LABEL_WIDTH = 24
RISK_LABEL_WIDTH = 55


def _with_atomic_risks(risks: DataFrame) -> DataFrame:
    return risks.withColumn("atoms", find_terms("risk", ATOMIC_RISKS)).withColumn(
        "combined", F.size("atoms") > 1
    )


def _sum_cases_if(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("cases"))), F.lit(0))


def _rank_atomic_risks() -> Column:
    """Aggregate the seven atomic risks and their case counts into an array sorted by cases descending, then name."""

    def aggregate_cases(atomic_risk: str) -> Column:
        has_risk = F.array_contains("atoms", atomic_risk)
        return F.struct(
            (-_sum_cases_if(has_risk)).alias("order"),
            F.lit(atomic_risk).alias("risk"),
            _sum_cases_if(has_risk).alias("cases"),
            _sum_cases_if(has_risk & F.col("combined")).alias("combo_cases"),
        )

    return F.sort_array(F.array(*map(aggregate_cases, ATOMIC_RISKS)))


def atom_totals(risks: DataFrame, selected_risks: Sequence[str] = ()) -> DataFrame:
    """Return total and combined-label cases per atomic risk. An empty selection returns all seven."""
    ranked_df = (
        _with_atomic_risks(risks)
        .agg(_rank_atomic_risks().alias("atoms"))
        .select(F.posexplode("atoms").alias("place", "atom"))
    )
    totals = ranked_df.select(
        "atom.risk",
        truncate_first_segment("atom.risk", ATOM_LABEL_WIDTH).alias("short_label"),
        "atom.cases",
        "atom.combo_cases",
        (F.col("place") + 1).alias("position"),
    )
    return (
        totals.filter(F.col("risk").isin(list(selected_risks)))
        if selected_risks
        else totals
    )


def highlights(risks: DataFrame) -> DataFrame:
    """Return one row with the total, single-label and combined-label case counts and the top atomic risk."""
    totals = _with_atomic_risks(risks).agg(
        _sum_cases_if(F.lit(True)).alias("total_cases"),
        _sum_cases_if(~F.col("combined")).alias("single_cases"),
        _sum_cases_if(F.col("combined")).alias("combined_cases"),
        _rank_atomic_risks()[0].alias("top"),
    )
    return totals.select(
        "total_cases",
        "single_cases",
        "combined_cases",
        percent("combined_cases", "total_cases", otherwise=0.0).alias("combined_share"),
        F.col("top.risk").alias("top_risk"),
        F.col("top.cases").alias("top_risk_cases"),
    )


def filter_risk_labels(
    risks: DataFrame, selected_risks: Sequence[str], mode: str | None, ascending: bool
) -> DataFrame:
    """Return labels containing a selected atomic risk for each view mode (All, Single, Combined), or only ``mode``.

    An empty selection keeps every label. Shares are relative to the filtered cases in the same view mode.
    """
    labels_df = _with_atomic_risks(risks).withColumn(
        "kind", F.when(F.col("combined"), "Combined").otherwise("Single")
    )
    if selected_risks:
        labels_df = labels_df.filter(
            F.arrays_overlap("atoms", F.lit(list(selected_risks)))
        )
    by_mode_df = labels_df.withColumn(
        "view_mode", F.explode(F.array(F.lit("All"), "kind"))
    )
    if mode is not None:
        by_mode_df = by_mode_df.filter(F.col("view_mode") == mode)
    # Label cardinality grows with the reported causes, so broadcast join the three totals instead of using a window.
    mode_totals = F.broadcast(
        by_mode_df.groupBy("view_mode").agg(F.sum("cases").alias("mode_cases"))
    )
    result_df = by_mode_df.join(mode_totals, "view_mode").select(
        "view_mode",
        "risk_type",
        "risk",
        "kind",
        "cases",
        rounded_percent("cases", "mode_cases", digits=1).alias("share"),
        truncate_with_ellipsis("risk", RISK_LABEL_WIDTH).alias("short_label"),
    )
    return result_df.orderBy(
        "view_mode", F.asc("cases") if ascending else F.desc("cases"), "risk"
    )
