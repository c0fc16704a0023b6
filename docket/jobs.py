"""Every job of the library by name, for the command line."""

from __future__ import annotations

from docket.plans import analysis, backlog, calibration, extraction, followup, intake, naming, parsing, publishing
from docket.streaming import jobs as streaming

JOBS = {
    "extract_fields": extraction.extract_fields,
    "validate_field_specs": extraction.validate_field_specs,
    "label_likelihoods": extraction.label_likelihoods,
    "candidate_posteriors": extraction.candidate_posteriors,
    "match_fields": extraction.match_fields,
    "weight_baseline": extraction.weight_baseline,
    "extreme_value_band": extraction.extreme_value_band,
    "value_histogram": extraction.value_histogram,
    "approx_weight_quantiles": extraction.approx_weight_quantiles,
    "approx_extreme_band": extraction.approx_extreme_band,
    "fit_value_mixture": extraction.fit_value_mixture,
    "value_mixture_density": extraction.value_mixture_density,
    "edit_profiles": calibration.edit_profiles,
    "fit_noise_rates": calibration.fit_noise_rates,
    "noise_rates_by_label": calibration.noise_rates_by_label,
    "noise_log_likelihood": calibration.noise_log_likelihood,
    "gate_recall_by_label": calibration.gate_recall_by_label,
    "top_label_variants": calibration.top_label_variants,
    "refit_and_match": calibration.refit_and_match,
    "recalibration_impact": calibration.recalibration_impact,
    "import_labelled_files": calibration.import_labelled_files,
    "stale_documents": followup.stale_documents,
    "reparse_failed_documents": followup.reparse_failed_documents,
    "field_value_outliers_by_site": followup.field_value_outliers_by_site,
    "label_drift_by_month": followup.label_drift_by_month,
    "delivered_weight_report": followup.delivered_weight_report,
    "standardise_documents": naming.standardise_documents,
    "cross_validate_noise_rates": naming.cross_validate_noise_rates,
    "top_labels": analysis.top_labels,
    "approx_top_labels": analysis.approx_top_labels,
    "approx_label_cardinality": analysis.approx_label_cardinality,
    "near_miss_labels": analysis.near_miss_labels,
    "threshold_sweep": analysis.threshold_sweep,
    "extraction_outcome_summary": analysis.extraction_outcome_summary,
    "ambiguous_documents": analysis.ambiguous_documents,
    "dedupe_form_rows": analysis.dedupe_form_rows,
    "confidence_by_outcome": analysis.confidence_by_outcome,
    "intake_uploads": intake.intake_uploads,
    "merge_name_map": intake.merge_name_map,
    "archive_images": intake.archive_images,
    "intake_daily_funnel": intake.intake_daily_funnel,
    "reupload_report": intake.reupload_report,
    "image_inventory": parsing.image_inventory,
    "parse_documents": parsing.parse_documents,
    "parse_waiting_uploads": parsing.parse_waiting_uploads,
    "flatten_replies": parsing.flatten_replies,
    "parse_error_summary": parsing.parse_error_summary,
    "form_field_csv_roundtrip": parsing.form_field_csv_roundtrip,
    "write_results": publishing.write_results,
    "parse_result_files": publishing.parse_result_files,
    "result_outcome_counts": publishing.result_outcome_counts,
    "publish_tickets": publishing.publish_tickets,
    "recheck_published_weights": publishing.recheck_published_weights,
    "extract_and_publish": publishing.extract_and_publish,
    "resolve_images": publishing.resolve_images,
    "document_status": publishing.document_status,
    "stage_latency": publishing.stage_latency,
    "process_backlog": backlog.process_backlog,
    "stream_intake": streaming.stream_intake,
    "stream_extraction": streaming.stream_extraction,
    "stream_form_rows_extraction": streaming.stream_form_rows_extraction,
    "stream_tickets": streaming.stream_tickets,
}
