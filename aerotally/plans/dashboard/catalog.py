"""Registry of the fifteen dashboard metrics, indexed by metric store key."""

from aerotally.plans.dashboard import order_metrics, search_metrics
from aerotally.plans.dashboard.metric import Metric

CONNECTING_SHARE = Metric(
    "connecting_share",
    lambda datasets: order_metrics.count_connecting_orders(datasets.orders),
    single_row=True,
)
TRANSFER_CITIES = Metric(
    "topcityconv",
    lambda datasets: order_metrics.count_orders_by_transfer_city(
        datasets.legs, datasets.orders
    ),
    ranked_by="city_num",
)
LEAD_TIME_BANDS = Metric(
    "predaytb",
    lambda datasets: order_metrics.count_orders_by_lead_time(datasets.legs),
    single_row=True,
)
TRIP_TYPE_SPLIT = Metric(
    "obrt",
    lambda datasets: order_metrics.count_orders_by_trip_type(datasets.headers),
)
INSURANCE_BY_YEAR = Metric(
    "insure_sum",
    lambda datasets: order_metrics.count_insurance_by_year(datasets.headers),
)
TRIP_HOURS_BANDS = Metric(
    "costhour",
    lambda datasets: order_metrics.count_orders_by_trip_hours(datasets.trip_hours),
    single_row=True,
)
SEARCH_TO_BUY = Metric(
    "searchbuy_sum",
    lambda datasets: search_metrics.count_buying_devices(datasets.devices),
    single_row=True,
)
NONBUYER_SEARCH_BANDS = Metric(
    "searchtimes",
    lambda datasets: search_metrics.count_nonbuyers_by_searches(datasets.devices),
    single_row=True,
)
SEARCHED_DESTINATIONS = Metric(
    "search_arrcity",
    lambda datasets: search_metrics.aggregate_by_city(
        datasets.demand_at("arrcity"), "code", datasets.airports
    ),
    ranked_by="peoplesnum",
)
SEARCHED_ORIGINS = Metric(
    "search_depcity",
    lambda datasets: search_metrics.aggregate_by_city(
        datasets.demand_at("depcity"), "code", datasets.airports
    ),
    ranked_by="peoplesnum",
)
SEARCHES_BEFORE_ORDER_BANDS = Metric(
    "order_search_sum",
    lambda datasets: search_metrics.count_orders_by_prior_searches(
        datasets.prior_searches
    ),
)
HESITATION_BANDS = Metric(
    "order_search_diffday",
    lambda datasets: search_metrics.count_orders_by_days_to_order(
        datasets.prior_searches
    ),
)
PRICE_BANDS = Metric(
    "pricearea",
    lambda datasets: order_metrics.count_departures_by_price(datasets.legs),
)
BOOKED_ORIGINS_METRIC = Metric(
    "depcitytop",
    lambda datasets: order_metrics.count_paths_by_city(
        datasets.paths, "dep_code", datasets.airports
    ),
    ranked_by="num",
)
BOOKED_DESTINATIONS_METRIC = Metric(
    "arrcitytop",
    lambda datasets: order_metrics.count_paths_by_city(
        datasets.paths, "arr_code", datasets.airports
    ),
    ranked_by="num",
)

METRICS = {
    metric.key: metric
    for metric in (
        CONNECTING_SHARE,
        TRANSFER_CITIES,
        LEAD_TIME_BANDS,
        TRIP_TYPE_SPLIT,
        INSURANCE_BY_YEAR,
        TRIP_HOURS_BANDS,
        SEARCH_TO_BUY,
        NONBUYER_SEARCH_BANDS,
        SEARCHED_DESTINATIONS,
        SEARCHED_ORIGINS,
        SEARCHES_BEFORE_ORDER_BANDS,
        HESITATION_BANDS,
        PRICE_BANDS,
        BOOKED_ORIGINS_METRIC,
        BOOKED_DESTINATIONS_METRIC,
    )
}
