"""Registry of the jobs exposed by the CLI, keyed by name. Each needs only a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tenurebook.models import (
    agent_outlook,
    band_cuts,
    forecast,
    rehires,
    specialisation,
)
from tenurebook.plans.audits import deals, lateness, roster
from tenurebook.plans.estimates import sampling, summaries
from tenurebook.plans.feeds import city_names, listings, validation
from tenurebook.plans.migration import archive, legacy
from tenurebook.plans.monthly import published
from tenurebook.plans.networks import deal_networks
from tenurebook.plans.performance import bands, places, teams, trends
from tenurebook.plans.workforce import careers, headcount
from tenurebook.stores import (
    assignments,
    deal_feed,
    deposit_history,
    refresh_log,
    tenure_repair,
)

_JOBS = (
    published.agent_slice_routine,
    published.deal_detail_report,
    published.deal_detail_routine,
    published.deals_city_extract,
    published.deposits_city_extract,
    published.experience_summary_by_agent,
    published.experience_summary_report,
    published.experience_summary_routine,
    published.month_close_run,
    published.monthly_agent_slice,
    published.monthly_deal_count,
    published.roster_city_extract,
    published.strict_roster,
    assignments.assignment_history,
    deal_feed.unified_deal_feed,
    deposit_history.deposit_history_merge,
    refresh_log.reporting_month_resolution,
    refresh_log.slice_refresh_replay,
    tenure_repair.tenure_record_repair,
    archive.extract_archive_history,
    archive.extract_archive_load,
    archive.extract_reconciliation,
    legacy.legacy_cutover_reconciliation,
    legacy.legacy_deals_migration,
    legacy.legacy_deposits_migration,
    city_names.city_name_matching,
    listings.interregional_rule_verdicts,
    listings.local_deal_facts,
    listings.object_class_coverage,
    listings.sales_roster,
    validation.feed_validation,
    deals.cross_feed_double_counts,
    deals.deal_filter_funnel,
    deals.rule_impact_by_city,
    deals.swapped_flag_audit,
    deals.unmatched_deals,
    lateness.late_arrival_report,
    lateness.slice_restatement_diff,
    roster.namesake_collisions,
    roster.roster_key_conflicts,
    roster.roster_policy_gap,
    roster.tenure_band_mismatch,
    bands.city_band_conversion,
    bands.property_class_mix,
    bands.script_usage_by_band,
    bands.tenure_productivity_curve,
    places.cross_city_deal_flows,
    places.regional_deal_counts,
    teams.management_rollup,
    teams.team_tenure_adjusted_score,
    teams.top_agents_by_city,
    trends.city_activity_trend,
    trends.deposit_to_deal_conversion,
    trends.month_to_date_progress,
    careers.agent_idle_spells,
    careers.hire_cohort_retention,
    careers.time_to_first_deal,
    headcount.band_headcount_projection,
    headcount.roster_movements,
    deal_networks.city_referral_rank,
    deal_networks.co_deal_networks,
    sampling.deal_audit_sample,
    summaries.approx_active_agents,
    summaries.approx_heavy_agents,
    summaries.approx_tenure_quantiles,
    agent_outlook.agent_attrition_model,
    agent_outlook.next_month_deal_model,
    band_cuts.tenure_band_cut_fit,
    forecast.city_deal_forecast,
    rehires.rehire_identity_linking,
    rehires.returner_band_corrections,
    specialisation.agent_specialisation_clusters,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}
