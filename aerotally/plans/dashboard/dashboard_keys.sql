-- The keys under which the dashboard looks for its metrics.
SELECT unnest([
    'connecting_share', 'topcityconv', 'predaytb', 'obrt', 'insure_sum', 'costhour',
    'searchbuy_sum', 'searchtimes', 'search_arrcity', 'search_depcity', 'order_search_sum',
    'order_search_diffday', 'pricearea', 'depcitytop', 'arrcitytop'
]) AS keyv
