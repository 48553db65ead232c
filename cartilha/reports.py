"""Every report by name. Each takes a session and a lake or source folder, and stores nothing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartilha.analysis import (
    calibration,
    distributions,
    history,
    levels,
    panel,
    progress,
    pupils,
    schools,
    small_areas,
    targets,
    trends,
)
from cartilha.models import (
    clusters,
    density,
    features,
    outlook,
    profiles,
    regression,
    risk,
)
from cartilha.monitoring import dashboard, deliveries, incidents, runs
from cartilha.plans import products
from cartilha.quality import coverage, findings, profile, rules

type Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    report.__name__: report
    for report in (
        products.largest_target_gaps,
        products.national_trend,
        products.parse_event_messages,
        products.compacted_event_queue,
        rules.check_duplicate_keys,
        rules.check_missing_values,
        rules.check_references,
        rules.check_value_ranges,
        rules.check_municipality_count,
        rules.check_state_reconciliation,
        rules.quality_report,
        findings.duplicate_pupil_keys,
        findings.orphan_municipality_codes,
        findings.state_rate_divergences,
        findings.undecoded_codes,
        findings.pupil_record_audit,
        findings.target_trajectory_audit,
        coverage.unmerged_events,
        coverage.unmatched_targets,
        profile.source_column_profile,
        dashboard.monitoring_dashboard,
        runs.stage_latency,
        runs.last_run_stages,
        runs.run_summary,
        runs.slow_stage_runs,
        incidents.recent_incidents,
        incidents.quality_incident_spells,
        deliveries.event_delivery_health,
        panel.municipal_panel,
        targets.state_target_gaps,
        targets.largest_gaps_per_state,
        targets.target_attainment_by_state,
        targets.pace_to_2030,
        targets.target_revisions,
        trends.year_over_year_change,
        trends.municipal_rate_inequality,
        history.event_rate_history,
        history.events_vs_published,
        pupils.proficiency_by_territory,
        pupils.network_inequality_by_region,
        pupils.cutoff_sensitivity,
        pupils.participation_by_municipality,
        pupils.microdata_vs_published,
        progress.rate_change_decomposition,
        progress.pupils_to_target,
        schools.school_ranking,
        schools.score_variance_split,
        schools.bootstrap_rate_error,
        distributions.weighted_score_quantiles,
        distributions.approx_score_quantiles,
        distributions.approx_coverage_counts,
        calibration.calibrate_pupil_weights,
        small_areas.small_area_rates,
        levels.reading_level_shift,
        features.municipality_features,
        regression.rate_regression,
        regression.rate_forecast,
        risk.target_miss_risk,
        outlook.target_2030_risk,
        profiles.similar_municipalities,
        clusters.vulnerability_clusters,
        density.vulnerability_density_clusters,
    )
}
