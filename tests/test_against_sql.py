"""Jobs compared with independently written SQL over the same tables."""

import pytest

from emporia.plans import as_of, audits, carts, changes, clicks, dimension_jobs, goods, iptable, order_detail, orders, reports, reviews
from emporia.streaming import corrections, jobs, lifecycle, visits
from tests.helpers import duckdb_rows, spark_rows

TABLES = ["change_rows", "goods_snapshot", "shop_snapshot", "goods_cat_snapshot", "org_snapshot",
          "shop_cat_snapshot", "ip_ranges", "cart_messages", "review_messages", "access_log", "binlog_entries", "ip_ranges_layered",
          "capture_log"]

CASES = [
    ("order_detail_wide", order_detail.order_detail_wide, order_detail.ORDER_DETAIL_WIDE_SQL),
    ("order_detail_keyed_table", order_detail.order_detail_keyed_table, order_detail.ORDER_DETAIL_KEYED_TABLE_SQL),
    ("order_detail_wide_positions", order_detail.order_detail_wide_positions,
     order_detail.ORDER_DETAIL_WIDE_POSITIONS_SQL),
    ("order_detail_wide_current_dims", order_detail.order_detail_wide_current_dims,
     order_detail.ORDER_DETAIL_WIDE_CURRENT_DIMS_SQL),
    ("order_detail_as_of", as_of.order_detail_as_of, as_of.ORDER_DETAIL_AS_OF_SQL),
    ("order_lifecycle", lifecycle.order_lifecycle, lifecycle.ORDER_LIFECYCLE_SQL),
    ("detail_corrections", corrections.detail_corrections, order_detail.DETAIL_CORRECTIONS_SQL),
    ("click_sessions", visits.click_sessions, visits.CLICK_SESSIONS_SQL),
    ("message_gaps", audits.message_gaps, audits.MESSAGE_GAPS_SQL),
    ("dimension_snapshot_changes", audits.dimension_snapshot_changes, audits.DIMENSION_SNAPSHOT_CHANGES_SQL),
    ("category_tree_paths", audits.category_tree_paths, audits.CATEGORY_TREE_PATHS_SQL),
    ("sink_wide_column_cells", order_detail.sink_wide_column_cells, order_detail.SINK_WIDE_COLUMN_CELLS_SQL),
    ("sink_keyed_upsert", order_detail.sink_keyed_upsert, order_detail.SINK_KEYED_UPSERT_SQL),
    ("stream_fan_out", jobs.stream_fan_out, order_detail.ORDER_DETAIL_WIDE_SQL),
    ("project_order_lines", changes.project_order_lines, order_detail.PROJECT_ORDER_LINES_SQL),
    ("lookup_goods", order_detail.lookup_goods, order_detail.LOOKUP_GOODS_SQL),
    ("project_orders", changes.project_orders, changes.PROJECT_ORDERS_SQL),
    ("orders_wide", orders.orders_wide, orders.ORDERS_WIDE_SQL),
    ("orders_wide_positions", orders.orders_wide_positions, orders.ORDERS_WIDE_POSITIONS_SQL),
    ("project_goods", changes.project_goods, changes.PROJECT_GOODS_SQL),
    ("project_dim_goods", changes.project_dim_goods, changes.PROJECT_DIM_GOODS_SQL),
    ("project_dim_shops", changes.project_dim_shops, changes.PROJECT_DIM_SHOPS_SQL),
    ("project_dim_goods_cats", changes.project_dim_goods_cats, changes.PROJECT_DIM_GOODS_CATS_SQL),
    ("project_dim_org", changes.project_dim_org, changes.PROJECT_DIM_ORG_SQL),
    ("project_dim_shop_cats", changes.project_dim_shop_cats, changes.PROJECT_DIM_SHOP_CATS_SQL),
    ("cdc_classify_action", changes.cdc_classify_action, changes.CLASSIFY_ACTION_SQL),
    ("goods_wide", goods.goods_wide, goods.GOODS_WIDE_SQL),
    ("lookup_shop", goods.lookup_shop, goods.LOOKUP_SHOP_SQL),
    ("lookup_org_path", goods.lookup_org_path, goods.LOOKUP_ORG_PATH_SQL),
    ("lookup_category_path", goods.lookup_category_path, goods.LOOKUP_CATEGORY_PATH_SQL),
    ("lookup_shop_categories", goods.lookup_shop_categories, goods.LOOKUP_SHOP_CATEGORIES_SQL),
    ("format_ip_ranges", iptable.format_ip_ranges, iptable.FORMAT_IP_RANGES_SQL),
    ("clean_ip_ranges", iptable.clean_ip_ranges, iptable.CLEAN_IP_RANGES_SQL),
    ("ip_ranges_by_place", iptable.ip_ranges_by_place, iptable.IP_RANGES_BY_PLACE_SQL),
    ("derive_click_region", iptable.derive_click_region, iptable.DERIVE_CLICK_REGION_SQL),
    ("derive_cart_region", iptable.derive_cart_region, iptable.DERIVE_CART_REGION_SQL),
    ("ingest_cart_events", carts.ingest_cart_events, carts.INGEST_CART_EVENTS_SQL),
    ("cart_wide", carts.cart_wide, carts.CART_WIDE_SQL),
    ("normalize_epoch_time", carts.normalize_epoch_time, carts.NORMALIZE_EPOCH_TIME_SQL),
    ("derive_ip_key", carts.derive_ip_key, carts.DERIVE_IP_KEY_SQL),
    ("lookup_ip_location", carts.lookup_ip_location, carts.LOOKUP_IP_LOCATION_SQL),
    ("ingest_comment_events", reviews.ingest_comment_events, reviews.INGEST_COMMENT_EVENTS_SQL),
    ("comments_wide", reviews.comments_wide, reviews.COMMENTS_WIDE_SQL),
    ("ingest_access_log", clicks.ingest_access_log, clicks.INGEST_ACCESS_LOG_SQL),
    ("ingest_access_log_headers", clicks.ingest_access_log_headers, clicks.INGEST_ACCESS_LOG_HEADERS_SQL),
    ("normalize_log_time", clicks.normalize_log_time, clicks.NORMALIZE_LOG_TIME_SQL),
    ("derive_referrer_domain", clicks.derive_referrer_domain, clicks.DERIVE_REFERRER_DOMAIN_SQL),
    ("project_click_columns", clicks.project_click_columns, clicks.PROJECT_CLICK_COLUMNS_SQL),
    ("click_log_wide", clicks.click_log_wide, clicks.CLICK_LOG_WIDE_SQL),
    ("click_log_wide_headers", clicks.click_log_wide_headers, clicks.CLICK_LOG_WIDE_HEADERS_SQL),
    ("dimension_bootstrap", dimension_jobs.dimension_bootstrap, dimension_jobs.DIMENSION_BOOTSTRAP_SQL),
    ("dimension_sync", jobs.dimension_sync, dimension_jobs.DIMENSION_SYNC_SQL),
    ("dimension_bootstrap_then_sync", dimension_jobs.dimension_bootstrap_then_sync, dimension_jobs.DIMENSION_BOOTSTRAP_THEN_SYNC_SQL),
    ("dimension_history", dimension_jobs.dimension_history, dimension_jobs.DIMENSION_HISTORY_SQL),
    ("orders_keyed_table", orders.orders_keyed_table, orders.ORDERS_KEYED_TABLE_SQL),
    ("daily_sales", reports.daily_sales, reports.DAILY_SALES_SQL),
    ("goods_performance", reports.goods_performance, reports.GOODS_PERFORMANCE_SQL),
    ("hourly_traffic", reports.hourly_traffic, reports.HOURLY_TRAFFIC_SQL),
    ("cart_conversion", reports.cart_conversion, reports.CART_CONVERSION_SQL),
    ("dimension_upsert", dimension_jobs.dimension_upsert, dimension_jobs.DIMENSION_UPSERT_SQL),
    ("dimension_delete", dimension_jobs.dimension_delete, dimension_jobs.DIMENSION_DELETE_SQL),
    ("dimension_duplicate_ids", dimension_jobs.dimension_duplicate_ids, dimension_jobs.DUPLICATE_IDS_SQL),
    ("cdc_route_by_table", changes.cdc_route_by_table, changes.CDC_ROUTE_BY_TABLE_SQL),
    ("cdc_filter_dimensions", changes.cdc_filter_dimensions, changes.CDC_FILTER_DIMENSIONS_SQL),
    ("cdc_subscribe_filter", changes.cdc_subscribe_filter, changes.CDC_SUBSCRIBE_FILTER_SQL),
    ("source_text_stream", jobs.source_text_stream, jobs.SOURCE_TEXT_STREAM_SQL),
    ("sink_debug_tap", jobs.sink_debug_tap, jobs.SINK_DEBUG_TAP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, scale, name, job, sql):
    folder = f"{data_root}/{scale}"
    assert spark_rows(job(spark, folder)) == duckdb_rows(folder, sql, TABLES)
