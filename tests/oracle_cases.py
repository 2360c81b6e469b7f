"""Each named query with the SQL that states its result."""

from vialtrack.plans import (
    cascade_delete,
    cascade_delete_sql,
    cohort_pull,
    cohort_pull_sql,
    export,
    export_sql,
    inventory,
    inventory_sql,
    request_files,
    request_files_sql,
    request_pull,
    request_pull_sql,
    snapshot,
    snapshot_sql,
    stored_export,
)
from vialtrack.streaming import serum_stream

CASES = {
    "specimen_details": (inventory.specimen_details, inventory_sql.SPECIMEN_DETAILS_SQL),
    "specimen_root_link": (inventory.specimen_root_link, inventory_sql.SPECIMEN_ROOT_LINK_SQL),
    "specimen_lookups": (inventory.specimen_lookups, inventory_sql.SPECIMEN_LOOKUPS_SQL),
    "specimen_subject_via_root": (inventory.specimen_subject_via_root, inventory_sql.SUBJECT_VIA_ROOT_SQL),
    "specimen_subject_via_own_visit": (
        inventory.specimen_subject_via_own_visit, inventory_sql.SUBJECT_VIA_OWN_VISIT_SQL),
    "specimen_positions": (inventory.specimen_positions, inventory_sql.SPECIMEN_POSITIONS_SQL),
    "specimen_top_container": (inventory.specimen_top_container, inventory_sql.SPECIMEN_TOP_CONTAINER_SQL),
    "active_specimens": (inventory.active_specimens, inventory_sql.ACTIVE_SPECIMENS_SQL),
    "rootless_specimens": (inventory.rootless_specimens, inventory_sql.ROOTLESS_SPECIMENS_SQL),
    "unplaced_specimens": (inventory.unplaced_specimens, inventory_sql.UNPLACED_SPECIMENS_SQL),
    "study_specimens": (inventory.study_specimens, inventory_sql.STUDY_SPECIMENS_SQL),
    "specimens_of_types": (inventory.specimens_of_types, inventory_sql.SPECIMENS_OF_TYPES_SQL),
    "export_storage_filter": (inventory.export_storage_filter, inventory_sql.EXPORT_STORAGE_FILTER_SQL),
    "allow_listed_storage_specimens": (
        inventory.allow_listed_storage_specimens, inventory_sql.ALLOW_LISTED_STORAGE_SQL),
    "strict_storage_specimens": (inventory.strict_storage_specimens, inventory_sql.STRICT_STORAGE_SQL),
    "dense_row_numbers": (inventory.dense_row_numbers, inventory_sql.DENSE_ROW_NUMBERS_SQL),
    "visit_sizes": (inventory.visit_sizes, inventory_sql.VISIT_SIZES_SQL),
    "first_specimen_per_visit": (inventory.first_specimen_per_visit, inventory_sql.FIRST_SPECIMEN_PER_VISIT_SQL),
    "request_file_parse": (request_files.request_file_parse, request_files_sql.REQUEST_FILE_PARSE_SQL),
    "request_file_validation": (
        request_files.request_file_validation, request_files_sql.REQUEST_FILE_VALIDATION_SQL),
    "key_list_load": (request_files.key_list_load, request_files_sql.KEY_LIST_LOAD_SQL),
    "specimens_by_inventory_ids": (
        request_files.specimens_by_inventory_ids, request_files_sql.SPECIMENS_BY_INVENTORY_IDS_SQL),
    "cohort_specimens": (request_files.cohort_specimens, request_files_sql.COHORT_SPECIMENS_SQL),
    "source_snapshot_scan": (snapshot.source_snapshot_scan, snapshot_sql.SOURCE_SNAPSHOT_COUNTS_SQL),
    "specimen_export": (export.specimen_export, export_sql.SPECIMEN_EXPORT_SQL),
    "specimen_export_recreate": (export.specimen_export_recreate, export_sql.SPECIMEN_EXPORT_SQL),
    "request_date_band_matches": (
        request_pull.request_date_band_matches, request_pull_sql.REQUEST_DATE_BAND_MATCHES_SQL),
    "serum_candidates": (request_pull.serum_candidates, request_pull_sql.SERUM_CANDIDATES_SQL),
    "serum_pick_list": (request_pull.serum_pick_list, request_pull_sql.SERUM_PICK_LIST_SQL),
    "serum_pick_list_stream": (serum_stream.serum_pick_list_stream, request_pull_sql.SERUM_PICK_LIST_SQL),
    "serum_type_counts": (request_pull.serum_type_counts, request_pull_sql.SERUM_TYPE_COUNTS_SQL),
    "serum_unmatched_requests": (
        request_pull.serum_unmatched_requests, request_pull_sql.SERUM_UNMATCHED_REQUESTS_SQL),
    "plasma_candidates": (request_pull.plasma_candidates, request_pull_sql.PLASMA_CANDIDATES_SQL),
    "plasma_pick_list": (request_pull.plasma_pick_list, request_pull_sql.PLASMA_PICK_LIST_SQL),
    "plasma_type_counts": (request_pull.plasma_type_counts, request_pull_sql.PLASMA_TYPE_COUNTS_SQL),
    "plasma_unmatched_requests": (
        request_pull.plasma_unmatched_requests, request_pull_sql.PLASMA_UNMATCHED_REQUESTS_SQL),
    "plasma_quota_fill": (request_pull.plasma_quota_fill, request_pull_sql.PLASMA_QUOTA_FILL_SQL),
    "cohort_pick_list": (cohort_pull.cohort_pick_list, cohort_pull_sql.COHORT_PICK_LIST_SQL),
    "cohort_misses": (cohort_pull.cohort_misses, cohort_pull_sql.COHORT_MISSES_SQL),
    "plasma_shared_picks": (request_pull.plasma_shared_picks, request_pull_sql.PLASMA_SHARED_PICKS_SQL),
    "cascade_delete": (cascade_delete.cascade_delete, cascade_delete_sql.CASCADE_DELETE_SQL),
    "specimen_after_delete": (cascade_delete.specimen_after_delete, cascade_delete_sql.SPECIMEN_AFTER_DELETE_SQL),
    "collection_event_after_delete": (
        cascade_delete.collection_event_after_delete, cascade_delete_sql.COLLECTION_EVENT_AFTER_DELETE_SQL),
    "dispatch_specimen_after_delete": (
        cascade_delete.dispatch_specimen_after_delete, cascade_delete_sql.DISPATCH_SPECIMEN_AFTER_DELETE_SQL),
    "event_attr_after_delete": (
        cascade_delete.event_attr_after_delete, cascade_delete_sql.EVENT_ATTR_AFTER_DELETE_SQL),
    "export_after_delete": (cascade_delete.export_after_delete, cascade_delete_sql.EXPORT_AFTER_DELETE_SQL),
    "delete_removed_specimens": (
        cascade_delete.delete_removed_specimens, cascade_delete_sql.DELETE_REMOVED_SPECIMENS_SQL),
    "delete_removed_dispatch_links": (
        cascade_delete.delete_removed_dispatch_links, cascade_delete_sql.DELETE_REMOVED_DISPATCH_LINKS_SQL),
    "delete_removed_dispatches": (
        cascade_delete.delete_removed_dispatches, cascade_delete_sql.DELETE_REMOVED_DISPATCHES_SQL),
    "delete_removed_visits": (cascade_delete.delete_removed_visits, cascade_delete_sql.DELETE_REMOVED_VISITS_SQL),
    "delete_removed_event_attrs": (
        cascade_delete.delete_removed_event_attrs, cascade_delete_sql.DELETE_REMOVED_EVENT_ATTRS_SQL),
    "delete_unknown_ids": (cascade_delete.delete_unknown_ids, cascade_delete_sql.DELETE_UNKNOWN_IDS_SQL),
    "delete_root_cleared": (cascade_delete.delete_root_cleared, cascade_delete_sql.DELETE_ROOT_CLEARED_SQL),
    "delete_dangling_references": (
        cascade_delete.delete_dangling_references, cascade_delete_sql.DELETE_DANGLING_REFERENCES_SQL),
    "target_dispatches": (cascade_delete.target_dispatches, cascade_delete_sql.TARGET_DISPATCHES_SQL),
    "target_visits": (cascade_delete.target_visits, cascade_delete_sql.TARGET_VISITS_SQL),
    "first_dispatch_per_target": (
        cascade_delete.first_dispatch_per_target, cascade_delete_sql.FIRST_DISPATCH_PER_TARGET_SQL),
    "export_changes": (export.export_changes, export_sql.EXPORT_CHANGES_SQL),
    "root_pointer_repair": (snapshot.root_pointer_repair, snapshot_sql.ROOT_POINTER_REPAIR_SQL),
    "dispatch_after_delete": (cascade_delete.dispatch_after_delete, cascade_delete_sql.DISPATCH_AFTER_DELETE_SQL),
    "specimen_delete_log": (cascade_delete.specimen_delete_log, cascade_delete_sql.SPECIMEN_DELETE_LOG_SQL),
    "missed_request_review": (request_pull.missed_request_review, request_pull_sql.MISSED_REQUEST_REVIEW_SQL),
    "dispatch_sizes": (cascade_delete.dispatch_sizes, cascade_delete_sql.DISPATCH_SIZES_SQL),
    "unknown_key_suggestions": (request_files.unknown_key_suggestions, request_files_sql.UNKNOWN_KEY_SUGGESTIONS_SQL),
    "export_partial_refresh": (stored_export.export_partial_refresh, export_sql.EXPORT_PARTIAL_REFRESH_SQL),
    "stock_report": (export.stock_report, export_sql.STOCK_REPORT_SQL),
    "export_omissions": (export.export_omissions, export_sql.EXPORT_OMISSIONS_SQL),
    "specimen_as_of_change": (snapshot.specimen_as_of_change, snapshot_sql.SPECIMEN_AS_OF_CHANGE_SQL),
}
