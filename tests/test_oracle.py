"""Every batch job against SQL stating its expected result, run by DuckDB over the same tables."""

import os

import pytest

from oracle import assert_same, duck
from tallyfeed.operators import count_windows, engagement, exclusion, fleet, ingest, joins, lateness, lines, messages
from tallyfeed.operators import numbers, running, sales, site_links, staff_history, tick_hours, time_windows, visits
from tallyfeed.plans import batch

CASES = {
    "text_scan": (batch.text_scan, lines.TEXT_SCAN_SQL),
    "first_n": (batch.first_n, lines.FIRST_N_SQL),
    "prefix_filter": (batch.prefix_filter, lines.PREFIX_FILTER_SQL),
    "prefix_line_count": (batch.prefix_line_count, lines.PREFIX_LINE_COUNT_SQL),
    "split_fields": (batch.split_fields, lines.SPLIT_FIELDS_SQL),
    "first_two_tokens": (batch.first_two_tokens, lines.FIRST_TWO_TOKENS_SQL),
    "stream_events": (batch.stream_events, ingest.VALID_TICKS_SQL),
    "tick_line_rejects": (batch.tick_line_rejects, ingest.TICK_REJECTS_SQL),
    "export_event_lines": (batch.export_event_lines, lines.RENDER_TICK_LINES_SQL),
    "cab_trips": (batch.cab_trips, ingest.CAB_TRIPS_SQL),
    "ongoing_filter": (batch.ongoing_filter, ingest.ONGOING_TRIPS_SQL),
    "clicks": (batch.clicks, ingest.CLICKS_SQL),
    "purchases": (batch.purchases, ingest.VALID_PURCHASES_SQL),
    "employees": (batch.employees, ingest.EMPLOYEES_SQL),
    "project_fields": (batch.project_fields, ingest.PROJECT_MONTH_QTY_SQL),
    "id_pairs": (batch.id_pairs, ingest.ID_PAIRS_SQL),
    "clicks_per_site": (batch.clicks_per_site, visits.CLICKS_PER_SITE_SQL),
    "distinct_users_per_site": (batch.distinct_users_per_site, visits.DISTINCT_USERS_PER_SITE_SQL),
    "site_click_summary": (batch.site_click_summary, visits.SITE_CLICK_SUMMARY_SQL),
    "most_clicked_site": (batch.most_clicked_site, visits.MOST_CLICKED_SITE_SQL),
    "least_clicked_site": (batch.least_clicked_site, visits.LEAST_CLICKED_SITE_SQL),
    "sort_within_group": (batch.sort_within_group, visits.SORT_WITHIN_GROUP_SQL),
    "join_pairs": (batch.join_pairs, joins.JOIN_PAIRS_SQL),
    "join_project": (batch.join_project, joins.JOIN_PROJECT_SQL),
    "broadcast_exclude": (batch.broadcast_exclude, exclusion.BROADCAST_EXCLUDE_SQL),
    "broadcast_exclude_count": (batch.broadcast_exclude_count, exclusion.BROADCAST_EXCLUDE_COUNT_SQL),
    "department_exclusion_totals": (batch.department_exclusion_totals,
                                    exclusion.DEPARTMENT_EXCLUSION_TOTALS_SQL),
    "parity_split": (batch.parity_split, numbers.PARITY_SPLIT_SQL),
    "bulk_iterate": (batch.bulk_iterate, numbers.BULK_ITERATE_SQL),
    "sample_hit_ratio": (batch.sample_hit_ratio, numbers.SAMPLE_HIT_RATIO_SQL),
    "running_min": (batch.running_min, running.RUNNING_MIN_SQL),
    "running_min_keep_first": (batch.running_min_keep_first, running.RUNNING_MIN_KEEP_FIRST_SQL),
    "running_min_by": (batch.running_min_by, running.RUNNING_MIN_BY_SQL),
    "running_month_avg": (batch.running_month_avg, running.RUNNING_MONTH_AVG_SQL),
    "month_purchase_totals": (batch.month_purchase_totals, running.MONTH_PURCHASE_TOTALS_SQL),
    "running_count": (batch.running_count, running.RUNNING_COUNT_SQL),
    "running_top_destination": (batch.running_top_destination, running.RUNNING_TOP_DESTINATION_SQL),
    "destination_trip_counts": (batch.destination_trip_counts, running.DESTINATION_TRIP_COUNTS_SQL),
    "avg_pax_by_pickup": (batch.avg_pax_by_pickup, running.AVG_PAX_BY_PICKUP_SQL),
    "avg_pax_by_driver": (batch.avg_pax_by_driver, running.AVG_PAX_BY_DRIVER_SQL),
    "pickup_pax_totals": (batch.pickup_pax_totals, running.PICKUP_PAX_TOTALS_SQL),
    "driver_pax_totals": (batch.driver_pax_totals, running.DRIVER_PAX_TOTALS_SQL),
    "tumbling_sum": (batch.tumbling_sum, time_windows.TUMBLING_SUM_SQL),
    "sliding_sum": (batch.sliding_sum, time_windows.SLIDING_SUM_SQL),
    "session_sum": (batch.session_sum, time_windows.SESSION_SUM_SQL),
    "watermark_bounded_session": (batch.watermark_bounded_session,
                                  time_windows.WATERMARK_BOUNDED_SESSION_SQL),
    "watermark_monotonic": (batch.watermark_monotonic, time_windows.WATERMARK_MONOTONIC_SQL),
    "late_data_drop": (batch.late_data_drop, time_windows.LATE_DATA_DROP_SQL),
    "count_trigger_sum": (batch.count_trigger_sum, count_windows.COUNT_TRIGGER_SUM_SQL),
    "count_evictor_sum": (batch.count_evictor_sum, count_windows.COUNT_EVICTOR_SUM_SQL),
    "value_state_flush": (batch.value_state_flush, count_windows.VALUE_STATE_FLUSH_SQL),
    "list_state_flush": (batch.list_state_flush, count_windows.LIST_STATE_FLUSH_SQL),
    "related_sites": (batch.related_sites, site_links.RELATED_SITES_SQL),
    "site_suggestions": (batch.site_suggestions, site_links.SITE_SUGGESTIONS_SQL),
    "site_engagement": (batch.site_engagement, engagement.SITE_ENGAGEMENT_SQL),
    "employee_history": (batch.employee_history, staff_history.EMPLOYEE_HISTORY_SQL),
    "late_loss_by_delay": (batch.late_loss_by_delay, lateness.LATE_LOSS_BY_DELAY_SQL),
    "category_month_report": (batch.category_month_report, sales.CATEGORY_MONTH_REPORT_SQL),
    "feed_health": (batch.feed_health, tick_hours.FEED_HEALTH_SQL),
    "word_counts": (batch.word_counts, lines.WORD_COUNTS_SQL),
    "typed_messages": (batch.typed_messages, messages.TYPED_MESSAGES_SQL),
    "daily_tag_trends": (batch.daily_tag_trends, messages.DAILY_TAG_TRENDS_SQL),
    "tick_hour_totals": (batch.tick_hour_totals, tick_hours.TICK_HOUR_TOTALS_SQL),
    "tick_surges": (batch.tick_surges, tick_hours.TICK_SURGES_SQL),
    "fleet_status": (batch.fleet_status, fleet.FLEET_STATUS_SQL),
    "location_flows": (batch.location_flows, fleet.LOCATION_FLOWS_SQL),
    "reducing_state_flush": (batch.reducing_state_flush, count_windows.REDUCING_STATE_FLUSH_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        root = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    job, sql = CASES[name]
    assert_same(job(spark, root), duck(root), sql)
