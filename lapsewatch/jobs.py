"""Registry of stand-alone jobs for the CLI, keyed by name."""

from lapsewatch.plans import (
    evaluation,
    experiments,
    features,
    ingestion,
    listening,
    maintenance,
    memberships,
    quality,
    retention,
    stages,
    training,
)
from lapsewatch.streaming import (
    activity,
    alerts,
    payments,
    scoring,
    sessions,
    usage,
    winback,
)

JOBS = {
    job.__name__: job
    for job in (
        ingestion.ingest_tables,
        ingestion.ingest_member_profiles,
        ingestion.infer_csv_schema,
        ingestion.quarantine_csv_lines,
        features.master_features,
        features.derive_features,
        features.anchor_dates,
        features.payment_rollup,
        features.usage_rollup,
        features.scoring_features,
        features.encode_categories,
        features.point_in_time_features,
        stages.churn_end_to_end,
        stages.score_new_delivery,
        training.train_churn_model,
        training.saved_run_diagnostics,
        training.batch_score,
        training.stratified_folds,
        training.out_of_fold_scores,
        training.explain_scores,
        training.retrain_and_promote,
        experiments.validation_report,
        experiments.feature_importance,
        experiments.logistic_baseline,
        experiments.tune_boosted_trees,
        experiments.run_experiments,
        experiments.boosting_curve,
        experiments.permutation_importance,
        experiments.temporal_backtest,
        evaluation.roc_auc,
        evaluation.roc_curve,
        evaluation.confusion_matrix,
        evaluation.precision_by_threshold,
        evaluation.compare_runs,
        evaluation.lift_by_decile,
        evaluation.calibration_table,
        evaluation.auc_by_segment,
        evaluation.auc_difference_test,
        evaluation.risk_band_migration,
        evaluation.approx_roc_auc,
        evaluation.bootstrap_auc_interval,
        evaluation.isotonic_calibration,
        evaluation.calibrated_scores,
        quality.validate_inputs,
        quality.key_coverage,
        quality.feature_profile,
        quality.feature_correlations,
        quality.feature_auc_screen,
        quality.usage_drift,
        quality.scoring_drift,
        quality.approx_listening_quantiles,
        quality.approx_shared_accounts,
        maintenance.subscriber_days,
        maintenance.load_logs_by_day,
        maintenance.refresh_master_incrementally,
        maintenance.upsert_member_profiles,
        listening.avg_listening_sessions,
        listening.monthly_listening,
        listening.listening_streaks,
        listening.rolling_usage,
        listening.active_subscribers_daily,
        listening.approx_active_subscribers,
        listening.approx_returning_listeners,
        listening.listener_segments,
        memberships.cohort_lifetime_value,
        memberships.monthly_subscriber_flow,
        memberships.promo_conversion,
        memberships.renewal_features,
        memberships.membership_spells,
        memberships.lapse_labels,
        memberships.membership_survival,
        memberships.usage_before_cancellation,
        memberships.usage_by_plan,
        memberships.lifetime_value_by_state,
        retention.churn_by_segment,
        retention.churn_by_recency_and_activity,
        retention.recently_inactive_subscribers,
        retention.declining_listeners,
        retention.campaign_targets,
        retention.revenue_at_risk,
        activity.stream_daily_activity,
        alerts.stream_inactivity_alerts,
        payments.stream_subscription_state,
        payments.stream_unique_payments,
        scoring.stream_score_subscribers,
        sessions.stream_listening_sessions,
        usage.stream_usage_features,
        winback.stream_listening_after_cancel,
    )
}
