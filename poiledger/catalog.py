"""Registry of the reports available from the CLI, keyed by name. Each takes ``(spark, data_dir)``."""

from poiledger.models import accessibility, categories, forecast, territories
from poiledger.models import postcodes as postcode_model
from poiledger.plans import (
    actions,
    area_tables,
    daily_export,
    extract,
    quarantine,
    reassignment,
    snapshots,
)
from poiledger.reports import (
    activity,
    borders,
    edits,
    feed,
    hours,
    names,
    neighbourhoods,
    postcodes,
    sketches,
    supply,
    timelines,
    vandalism,
    ways,
)

REPORTS = {
    report.__name__: report
    for report in (
        extract.extract_run_report,
        quarantine.poi_extract_quarantine,
        feed.change_file_validation,
        feed.change_node_decode,
        feed.skipped_element_census,
        feed.feed_sequence_gaps,
        daily_export.daily_change_export,
        ways.way_poi_extract,
        ways.building_tenants,
        edits.node_tag_table,
        actions.action_split,
        edits.poi_sample,
        edits.changeset_summary,
        edits.tag_key_statistics,
        edits.version_gap_audit,
        area_tables.area_key_check,
        area_tables.area_filter,
        borders.box_overlap_audit,
        borders.area_box_fit,
        borders.postcode_neighbours,
        borders.postcode_edition_diff,
        postcodes.first_box_join,
        postcodes.polygon_postcode_join,
        postcodes.box_error_by_postcode,
        postcodes.nearest_box_fallback,
        postcodes.postcode_overwrite_audit,
        reassignment.postcode_reassignment,
        snapshots.poi_current_table,
        timelines.poi_history_intervals,
        timelines.poi_stock_by_month,
        timelines.poi_lifecycle_events,
        timelines.poi_tag_diffs,
        timelines.poi_moves,
        timelines.poi_reverts,
        timelines.stale_log_entries,
        timelines.cash_point_losses,
        timelines.poi_net_changes,
        activity.postcode_daily_changes,
        activity.postcode_hierarchy_rollup,
        activity.poi_tile_counts,
        activity.edit_spikes,
        supply.postcode_supply,
        supply.top_categories_per_postcode,
        supply.bank_operator_shares,
        supply.attribute_completeness,
        supply.amenity_list_coverage,
        neighbourhoods.nearest_cash_points,
        neighbourhoods.bank_surroundings,
        neighbourhoods.duplicate_poi_groups,
        neighbourhoods.shopping_districts,
        neighbourhoods.cash_point_site_selection,
        hours.weekly_opening_minutes,
        hours.open_at_instant,
        names.approx_similar_names,
        names.chain_resolution,
        vandalism.suspicious_changesets,
        sketches.approx_distinct_edited_nodes,
        sketches.approx_delay_quantiles,
        sketches.approx_frequent_tags,
        categories.category_from_name,
        accessibility.wheelchair_prediction,
        postcode_model.postcode_from_position,
        forecast.change_volume_forecast,
        territories.shop_territories,
    )
}
