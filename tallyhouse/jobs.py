"""Registry of jobs by name. Each job takes a SparkSession and a source directory, followed by its own options."""

from tallyhouse.plans import ad_hoc
from tallyhouse.plans.analytics import audience, duels, estimates, rankings, scoring
from tallyhouse.plans.integrity import audit_sample, bursts, outliers, rings
from tallyhouse.plans.loading import bulk, layout, lookup, participants, viewers, votes
from tallyhouse.plans.models import following, habits, scores
from tallyhouse.plans.quality import (
    checks,
    fact_audit,
    overview,
    reconciliation,
    store_audits,
)
from tallyhouse.plans.reports import from_source, from_warehouse
from tallyhouse.plans.serving import (
    document_search,
    documents,
    extract,
    upkeep,
    wide_rows,
)
from tallyhouse.plans.warehouse import (
    annulment,
    build,
    corrections,
    county_reload,
    deliveries,
    incremental,
    refresh,
)
from tallyhouse.streaming import feeds, sessions, totals, warehouse

_ALL_JOBS = (
    # Loading and maintaining the source tables
    bulk.source_load,
    bulk.placeholder_parents,
    votes.votes_insert,
    votes.votes_insert_atomic,
    votes.votes_replay,
    viewers.viewers_insert,
    viewers.viewers_upsert,
    participants.participant_county_backfill,
    participants.participant_county_reconcile,
    participants.participant_county_history,
    participants.votes_by_county_as_of,
    layout.votes_partitioned_write,
    layout.votes_bucketed_write,
    lookup.participant_votes_lookup,
    layout.votes_schema_change,
    layout.ballot_surrogate_keys,
    layout.edition_totals,
    # Warehouse
    build.warehouse_build,
    county_reload.dim_county,
    county_reload.dim_participant_build,
    build.fact_votes_build,
    build.fact_votes_summary_build,
    build.fact_county_votes_build,
    incremental.fact_votes_incremental_merge,
    corrections.warehouse_county_correction,
    corrections.warehouse_viewer_restatement,
    corrections.fact_votes_reprice,
    county_reload.warehouse_county_rekey,
    deliveries.incremental_refresh,
    annulment.vote_annulment,
    refresh.full_refresh,
    refresh.full_refresh_with_restart,
    # Reports
    from_source.vote_breakdown,
    from_source.home_county_votes,
    from_source.income_by_viewer_county,
    from_source.tariff_comparison,
    from_warehouse.vote_breakdown_star,
    from_warehouse.home_county_votes_star,
    from_warehouse.income_by_participant_county,
    from_warehouse.income_cube,
    from_warehouse.mode_share_trend,
    from_warehouse.fact_listing,
    from_warehouse.mode_totals,
    # Serving stores
    extract.mode_totals_extract,
    wide_rows.wide_row_migration,
    wide_rows.wide_row_year_lookup,
    documents.document_migration,
    documents.document_json_export,
    documents.document_counts,
    documents.document_insert_if_absent,
    upkeep.serving_change_feed,
    document_search.fact_document_search,
    document_search.documents_to_wide_rows,
    # Data quality
    checks.check_required,
    checks.check_domains,
    checks.check_types,
    checks.check_unique_keys,
    checks.check_foreign_keys,
    overview.constraint_report,
    reconciliation.warehouse_reconciliation,
    reconciliation.income_reconciliation,
    fact_audit.fact_audit,
    store_audits.wide_row_drift,
    store_audits.document_drift,
    store_audits.document_link_audit,
    # Analytics
    rankings.edition_leaderboard,
    rankings.one_vote_each_recount,
    rankings.county_favourites,
    scoring.jury_audience_gap,
    scoring.home_county_bias,
    scoring.county_vote_flows,
    duels.participant_head_to_head,
    duels.participant_preference_rank,
    audience.viewer_charges,
    audience.viewer_turnout,
    audience.viewer_retention,
    estimates.approx_distinct_voters,
    estimates.approx_audience_overlap,
    estimates.approx_delay_quantiles,
    estimates.approx_top_participants,
    # Vote integrity
    bursts.vote_bursts,
    rings.voting_rings,
    outliers.unusual_voter_scores,
    audit_sample.ballot_audit_sample,
    # Models
    scores.leniency_adjusted_scores,
    scores.score_prediction,
    following.fan_communities,
    following.participant_recommendations,
    habits.viewer_segments,
    habits.age_group_prediction,
    habits.viewer_return_prediction,
    # Streaming
    feeds.stream_vote_ingest,
    feeds.stream_late_votes,
    feeds.stream_votes_after_signup,
    totals.stream_wide_row_totals,
    totals.stream_leaderboard,
    totals.stream_county_income,
    totals.stream_vote_traffic,
    sessions.stream_viewer_sessions,
    warehouse.stream_warehouse_upkeep,
    # Ad hoc queries
    ad_hoc.sql,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
