"""Runnable jobs: each takes a session and the folder holding the tables.

The folder holds the raw extract as ``bookings.parquet`` and a loaded
warehouse as ``dw_<table>.parquet``. Jobs that write (dimension and fact
builds, refreshes, streams) write under a fresh folder inside the session's
shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgestar.plans import cancellation_patterns as patterns
from lodgestar.plans import (analytics, checks, dimensions, estimates, facts, graph, profile,
                             forecast, incremental, occupancy, refresh, relationships, repair, reports,
                             restatement, risk)
from lodgestar.session import new_work_dir
from lodgestar.sources import extract as extract_source
from lodgestar.sources.extract import read_extract
from lodgestar.sources.warehouse import FACT_KEY, FOREIGN_KEYS, read_star, read_table, write_table

EXTRACT_FILE = "bookings.parquet"
DELIVERIES_FILE = "extract_deliveries.parquet"


def extract_at(spark: SparkSession, root: str) -> DataFrame:
    return read_extract(spark, f"{root.rstrip('/')}/{EXTRACT_FILE}")


def _star(spark: SparkSession, root: str):
    return read_star(spark, root)


# Analytical questions over the loaded warehouse.
def revenue_by_hotel(spark, root): return analytics.revenue_by_hotel(_star(spark, root))
def bookings_by_hotel(spark, root): return analytics.bookings_by_hotel(_star(spark, root))
def total_cancellations(spark, root): return analytics.total_cancellations(_star(spark, root))
def top_guest_profiles(spark, root): return analytics.top_guest_profiles(_star(spark, root))
def monthly_bookings(spark, root): return analytics.monthly_bookings(_star(spark, root))
def cancellations_by_hotel(spark, root):
    return analytics.cancellations_by_hotel(_star(spark, root))
def avg_adr_by_month(spark, root): return analytics.avg_adr_by_month(_star(spark, root))
def bookings_by_segment(spark, root): return analytics.bookings_by_segment(_star(spark, root))
def room_type_popularity(spark, root): return analytics.room_type_popularity(_star(spark, root))
def guest_hotel_segments(spark, root): return analytics.guest_hotel_segments(_star(spark, root))
def revenue_by_segment(spark, root): return analytics.revenue_by_segment(_star(spark, root))
def revenue_by_country(spark, root): return analytics.revenue_by_country(_star(spark, root))
def adr_by_hotel_month(spark, root): return analytics.adr_by_hotel_month(_star(spark, root))
def monthly_cancellations_by_hotel(spark, root):
    return analytics.monthly_cancellations_by_hotel(_star(spark, root))
def cancellation_rate_by_segment_hotel(spark, root):
    return analytics.cancellation_rate_by_segment_hotel(_star(spark, root))
def room_assignment_changes(spark, root):
    return analytics.room_assignment_changes(_star(spark, root))
def stay_length_distribution(spark, root):
    return analytics.stay_length_distribution(_star(spark, root))
def lead_time_by_segment(spark, root): return analytics.lead_time_by_segment(_star(spark, root))
def deposit_type_cancellations(spark, root):
    return analytics.deposit_type_cancellations(_star(spark, root))
def repeat_guest_cancellations(spark, root):
    return analytics.repeat_guest_cancellations(_star(spark, root))
def yearly_revenue_by_hotel(spark, root):
    return analytics.yearly_revenue_by_hotel(_star(spark, root))
def party_size_by_hotel(spark, root): return analytics.party_size_by_hotel(_star(spark, root))


# Reports and dashboard data.
def monthly_revenue(spark, root): return reports.monthly_revenue(_star(spark, root))
def cancellation_matrix(spark, root): return reports.cancellation_matrix(_star(spark, root))
def revenue_for_year(spark, root, year: int = 2023):
    return reports.revenue_for_year(_star(spark, root), year)
def revenue_drill_down(spark, root): return reports.revenue_drill_down(_star(spark, root))
def revenue_drill_up(spark, root): return reports.revenue_drill_up(_star(spark, root))
def dashboard_datasets(spark, root, years=None):
    return reports.dashboard_datasets(_star(spark, root), years)


# Load validation over the loaded warehouse.
def table_row_counts(spark, root): return checks.table_row_counts(_star(spark, root))
def orphan_foreign_keys(spark, root): return checks.orphan_foreign_keys(_star(spark, root))
def constraint_audit(spark, root): return checks.constraint_audit(_star(spark, root))
def sample_rows(spark, root): return checks.sample_rows(_star(spark, root))
def duplicate_fact_rows(spark, root): return checks.duplicate_fact_rows(_star(spark, root))
def lookup_coverage(spark, root):
    return checks.lookup_coverage(extract_at(spark, root),
                                  read_table(spark, root, "dim_hotel"))


# The extract before loading.
def stage_extract(spark, root): return extract_source.stage_extract(extract_at(spark, root))
def staging_row_count(spark, root):
    return extract_source.staging_row_count(extract_at(spark, root))
def extract_quality_report(spark, root):
    return profile.extract_quality_report(extract_at(spark, root))
def date_week_conflicts(spark, root): return profile.date_week_conflicts(extract_at(spark, root))
def repeated_extract_lines(spark, root):
    return profile.repeated_extract_lines(extract_at(spark, root))
def enrich_staging(spark, root): return profile.enrich_staging(extract_at(spark, root))
def transform_preview(spark, root): return profile.transform_preview(extract_at(spark, root))


# Building the warehouse from the extract.
def _built_dimension(spark: SparkSession, root: str, table: str) -> DataFrame:
    out = f"{new_work_dir(spark, table)}/{table}"
    write_table(dimensions.build_dimension(extract_at(spark, root), dimensions.SPECS[table]), out)
    return spark.read.parquet(out)


def dim_hotel(spark, root): return _built_dimension(spark, root, "dim_hotel")
def dim_market_segment(spark, root): return _built_dimension(spark, root, "dim_market_segment")
def dim_room(spark, root): return _built_dimension(spark, root, "dim_room")
def dim_stay(spark, root): return _built_dimension(spark, root, "dim_stay")
def dim_booking_status(spark, root): return _built_dimension(spark, root, "dim_booking_status")
def dim_guest(spark, root): return _built_dimension(spark, root, "dim_guest")
def dim_date(spark, root): return _built_dimension(spark, root, "dim_date")


def fact_booking(spark, root):
    """Build dimensions and fact from the extract; return the written fact."""
    run_dir = new_work_dir(spark, "fact-load")
    return refresh.build_run(spark, extract_at(spark, root), run_dir).fact


def reject_bookings(spark, root):
    """Write the extract rows that cannot load, with their reason; return them."""
    out = f"{new_work_dir(spark, 'rejects')}/rejects"
    write_table(facts.reject_bookings(extract_at(spark, root)), out)
    return spark.read.parquet(out)


def refresh_warehouse(spark, root):
    """Full refresh into a fresh warehouse folder; returns per-table row counts."""
    return refresh.refresh_warehouse(spark, extract_at(spark, root),
                                     new_work_dir(spark, "warehouse"))


def load_reconciliation(spark, root):
    return refresh.load_reconciliation(spark, extract_at(spark, root),
                                       new_work_dir(spark, "reconcile"))


def repair_duplicate_dimensions(spark, root):
    """Merge duplicate dimension rows into new tables; returns every fact's keys."""
    repaired = repair.repair_duplicate_dimensions(spark, _star(spark, root), new_work_dir(spark, "repaired"))
    return repaired.fact.select(FACT_KEY, *FOREIGN_KEYS)


def lookup_fanout_audit(spark, root):
    return checks.lookup_fanout_audit(extract_at(spark, root), _star(spark, root))


# Relationship analysis on the booking graph.

def graph_vertices(spark, root): return graph.graph_vertices(_star(spark, root))
def graph_edges(spark, root): return graph.graph_edges(_star(spark, root))
def graph_match(spark, root): return graph.graph_match(_star(spark, root))
def graph_relationship_answers(spark, root):
    """Seven relationship questions, answered in a stored graph and confirmed in the star tables."""
    return relationships.graph_relationship_answers(spark, _star(spark, root), new_work_dir(spark, "graph"))
def guest_segment_components(spark, root):
    return graph.guest_segment_components(_star(spark, root))
def relationship_pagerank(spark, root):
    return graph.relationship_pagerank(_star(spark, root))


# Estimates and samples.
def approx_distinct_guest_profiles_by_month(spark, root):
    return estimates.approx_distinct_guest_profiles_by_month(extract_at(spark, root))
def approx_adr_quantiles_by_hotel(spark, root):
    return estimates.approx_adr_quantiles_by_hotel(_star(spark, root))
def approx_top_countries(spark, root):
    return estimates.approx_top_countries(extract_at(spark, root))
def stratified_booking_sample(spark, root, seed: int = 42):
    return estimates.stratified_booking_sample(extract_at(spark, root), seed=seed)


# Predictive jobs.
def cancellation_risk_model(spark, root):
    return risk.cancellation_risk_model(extract_at(spark, root))
def monthly_demand_forecast(spark, root):
    return forecast.monthly_demand_forecast(_star(spark, root))


def incremental_extract_load(spark, root):
    """First incremental run over the extract into a fresh growing warehouse."""
    return incremental.incremental_extract_load(spark, extract_at(spark, root),
                                                new_work_dir(spark, "incremental"))


def cancellation_by_lead_time_band(spark, root):
    return analytics.cancellation_by_lead_time_band(_star(spark, root))
def guest_country_segment_mix(spark, root):
    return analytics.guest_country_segment_mix(_star(spark, root))


# How hotels fill.
def nightly_occupancy(spark, root): return occupancy.nightly_occupancy(_star(spark, root))
def booking_pace(spark, root): return occupancy.booking_pace(_star(spark, root))
def missing_extract_nights(spark, root):
    return occupancy.missing_extract_nights(extract_at(spark, root))
def cancellation_patterns(spark, root): return patterns.cancellation_patterns(extract_at(spark, root))
def monthly_revenue_restatement(spark, root):
    return restatement.monthly_revenue_restatement(
        extract_at(spark, root), spark.read.parquet(f"{root.rstrip('/')}/{DELIVERIES_FILE}"))
