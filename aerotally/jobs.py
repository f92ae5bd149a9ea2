"""Registry of all jobs, keyed by name.

A job takes a session and the location of the input tables, and returns its result as a
DataFrame. All other parameters are optional keyword arguments.
"""

from aerotally.models.fares import fare_model
from aerotally.models.forecast import destination_demand_forecast
from aerotally.models.insurance import insurance_uptake_model
from aerotally.models.propensity import purchase_propensity_model
from aerotally.models.recommendations import destination_recommendations
from aerotally.models.robots import search_robot_scores
from aerotally.models.segments import traveller_segments
from aerotally.plans.dashboard.backfill import search_to_buy_backfill
from aerotally.plans.dashboard.key_counts import metric_key_counts
from aerotally.plans.dashboard.metric_jobs import (
    booked_destinations,
    booked_origins,
    connecting_share,
    hesitation_bands,
    insurance_by_year,
    lead_time_bands,
    nonbuyer_search_bands,
    price_bands,
    search_to_buy,
    searched_destinations,
    searched_origins,
    searches_before_order_bands,
    transfer_cities,
    trip_hours_bands,
    trip_type_split,
)
from aerotally.plans.dashboard.origin_rankings import origin_rankings_publish
from aerotally.plans.dashboard.refresh import dashboard_json_export, dashboard_refresh
from aerotally.plans.dashboard.restatement import dashboard_restatement
from aerotally.plans.dashboard.warehouse import catalog_refresh
from aerotally.plans.funnel.abandoned import abandoned_routes
from aerotally.plans.funnel.attribution import last_search_before_order
from aerotally.plans.funnel.conversion import route_conversion
from aerotally.plans.funnel.people import search_to_buy_by_person
from aerotally.plans.funnel.profiles import user_profiles
from aerotally.plans.funnel.time_to_order import search_to_order_curve
from aerotally.plans.funnel.visits import search_sessions
from aerotally.plans.maintenance.daily_routes import daily_route_searches
from aerotally.plans.maintenance.leg_feed import leg_feed_load, leg_feed_replace
from aerotally.plans.maintenance.order_changes import (
    international_legs_update,
    order_changes_merge,
)
from aerotally.plans.maintenance.status_history import order_status_history
from aerotally.plans.network.connections import cheapest_connections
from aerotally.plans.network.hubs import airport_hub_rank
from aerotally.plans.network.identities import traveller_identity_clusters
from aerotally.plans.network.markets import destination_communities
from aerotally.plans.orders.booking_curve import booking_curve
from aerotally.plans.orders.fare_index import monthly_fare_index
from aerotally.plans.orders.fare_outliers import fare_outliers
from aerotally.plans.orders.insurance_cube import insurance_uptake_cube
from aerotally.plans.orders.insurance_products import insurance_product_sales
from aerotally.plans.orders.monthly import monthly_order_metrics
from aerotally.plans.orders.rebookings import rebooking_effects
from aerotally.plans.orders.retention import buyer_cohort_retention
from aerotally.plans.orders.summary import order_summary
from aerotally.plans.quality.filing_delays import search_filing_delays
from aerotally.plans.quality.lookup_gaps import airport_lookup_gaps
from aerotally.plans.quality.lookup_repairs import airport_lookup_repairs
from aerotally.plans.quality.reconciliation import order_exclusion_reasons
from aerotally.plans.quality.source_report import source_quality_report
from aerotally.plans.quality.status_drift import order_status_drift
from aerotally.plans.searches.alternatives import co_searched_destinations
from aerotally.plans.searches.bursts import heavy_searchers
from aerotally.plans.searches.city_pairs import searched_city_pairs
from aerotally.plans.searches.monthly_ranks import monthly_destination_ranks
from aerotally.plans.searches.organic_demand import organic_searched_destinations
from aerotally.plans.searches.trend import destination_search_trend
from aerotally.plans.sketches.audiences import (
    approx_destination_people,
    approx_rolling_searchers,
    approx_search_to_buy,
)
from aerotally.plans.sketches.fare_quantiles import approx_fare_quantiles
from aerotally.plans.sketches.frequent_routes import approx_frequent_routes
from aerotally.plans.staging.jobs import (
    connecting_passengers,
    international_legs,
    order_paths,
    prior_searches,
    recent_buyers,
    trip_hours,
)
from aerotally.plans.trips.double_bookings import overlapping_bookings
from aerotally.plans.trips.hub_flows import transfer_flows
from aerotally.plans.trips.itineraries import passenger_itineraries
from aerotally.plans.trips.layovers import transfer_layovers
from aerotally.plans.trips.missing_routes import direct_route_opportunities
from aerotally.plans.trips.stays import round_trip_stays
from aerotally.plans.trips.stops import direct_vs_connecting
from aerotally.streaming.connecting import stream_connecting_share
from aerotally.streaming.demand import stream_destination_demand
from aerotally.streaming.legs import stream_international_legs
from aerotally.streaming.orders import stream_order_upsert
from aerotally.streaming.reminders import stream_abandoned_searches
from aerotally.streaming.search_ingest import stream_search_ingest
from aerotally.streaming.top_destinations import stream_searched_destinations
from aerotally.streaming.visits import stream_search_sessions

JOBS = {
    job.__name__: job
    for job in (
        dashboard_refresh,
        catalog_refresh,
        dashboard_restatement,
        dashboard_json_export,
        international_legs,
        trip_hours,
        order_paths,
        connecting_passengers,
        recent_buyers,
        prior_searches,
        metric_key_counts,
        origin_rankings_publish,
        connecting_share,
        transfer_cities,
        lead_time_bands,
        trip_type_split,
        insurance_by_year,
        trip_hours_bands,
        price_bands,
        booked_origins,
        booked_destinations,
        monthly_order_metrics,
        search_to_buy,
        nonbuyer_search_bands,
        searched_destinations,
        searched_origins,
        searches_before_order_bands,
        hesitation_bands,
        search_to_buy_backfill,
        searched_city_pairs,
        leg_feed_load,
        leg_feed_replace,
        order_changes_merge,
        order_status_history,
        international_legs_update,
        daily_route_searches,
        source_quality_report,
        airport_lookup_gaps,
        airport_lookup_repairs,
        order_exclusion_reasons,
        search_filing_delays,
        order_status_drift,
        order_summary,
        passenger_itineraries,
        transfer_layovers,
        transfer_flows,
        direct_vs_connecting,
        direct_route_opportunities,
        round_trip_stays,
        insurance_uptake_cube,
        insurance_product_sales,
        booking_curve,
        fare_outliers,
        monthly_fare_index,
        overlapping_bookings,
        buyer_cohort_retention,
        rebooking_effects,
        route_conversion,
        user_profiles,
        abandoned_routes,
        last_search_before_order,
        search_sessions,
        search_to_buy_by_person,
        search_to_order_curve,
        destination_search_trend,
        monthly_destination_ranks,
        co_searched_destinations,
        heavy_searchers,
        organic_searched_destinations,
        stream_search_ingest,
        stream_destination_demand,
        stream_searched_destinations,
        stream_search_sessions,
        stream_international_legs,
        stream_connecting_share,
        stream_order_upsert,
        stream_abandoned_searches,
        traveller_identity_clusters,
        airport_hub_rank,
        cheapest_connections,
        destination_communities,
        approx_destination_people,
        approx_rolling_searchers,
        approx_fare_quantiles,
        approx_frequent_routes,
        approx_search_to_buy,
        insurance_uptake_model,
        purchase_propensity_model,
        fare_model,
        traveller_segments,
        destination_recommendations,
        destination_demand_forecast,
        search_robot_scores,
    )
}
