"""Jobs paired with the DuckDB check query that states their result."""

from __future__ import annotations
from fleetlog.plans import maintenance as MT
from fleetlog.plans import work_orders_sql as WOS
from fleetlog.plans import tracking_sql as TRS
from fleetlog.plans import part_log_sql as PLS

CHECK_SQL = {
    "component_defect_rate": MT.COMPONENT_DEFECT_RATE_SQL,
    "attach_sku_terms": PLS.ATTACH_SKU_TERMS_SQL,
    "parse_amounts": PLS.PARSE_AMOUNTS_SQL,
    "standardize_part_usage": PLS.STANDARDIZE_PART_USAGE_SQL,
    "explode_quantity": PLS.EXPLODE_QUANTITY_SQL,
    "vehicle_age": PLS.VEHICLE_AGE_SQL,
    "number_replacements": PLS.NUMBER_REPLACEMENTS_SQL,
    "warranty_coverage": PLS.WARRANTY_COVERAGE_SQL,
    "warranty_class_summary": PLS.WARRANTY_CLASS_SUMMARY_SQL,
    "normalize_order_odometer": PLS.NORMALIZE_ORDER_ODOMETER_SQL,
    "part_unit_log": PLS.PART_UNIT_LOG_SQL,
    "tracking_state_upsert": TRS.TRACKING_STATE_UPSERT_SQL,
    "tracking_stats": TRS.TRACKING_STATS_SQL,
    "list_tracked": TRS.LIST_TRACKED_SQL,
    "manual_input_queue": TRS.MANUAL_INPUT_QUEUE_SQL,
    "conform_service_forms": WOS.CONFORM_SERVICE_FORMS_SQL,
    "filter_completed_requests": WOS.FILTER_COMPLETED_REQUESTS_SQL,
    "parse_mixed_dates": WOS.PARSE_MIXED_DATES_SQL,
    "processing_window": WOS.PROCESSING_WINDOW_SQL,
    "parse_odometers": WOS.PARSE_ODOMETERS_SQL,
    "normalize_prices": WOS.NORMALIZE_PRICES_SQL,
    "combine_part_columns": WOS.COMBINE_PART_COLUMNS_SQL,
    "explode_items": WOS.EXPLODE_ITEMS_SQL,
    "normalize_plates": WOS.NORMALIZE_PLATES_SQL,
    "map_service_types": WOS.MAP_SERVICE_TYPES_SQL,
    "normalize_labels": WOS.NORMALIZE_LABELS_SQL,
    "classify_driver_category": WOS.CLASSIFY_DRIVER_CATEGORY_SQL,
    "format_iso_timestamps": WOS.FORMAT_ISO_TIMESTAMPS_SQL,
    "derive_customer_flags": WOS.DERIVE_CUSTOMER_FLAGS_SQL,
    "enrich_by_plate": WOS.ENRICH_BY_PLATE_SQL,
    "estimate_zero_odometer": WOS.ESTIMATE_ZERO_ODOMETER_SQL,
    "flag_odometer_anomalies": WOS.FLAG_ODOMETER_ANOMALIES_SQL,
    "flag_iqr_outliers": WOS.FLAG_IQR_OUTLIERS_SQL,
    "complaint_dictionary": WOS.COMPLAINT_DICTIONARY_SQL,
    "split_complaints": WOS.SPLIT_COMPLAINTS_SQL,
}
