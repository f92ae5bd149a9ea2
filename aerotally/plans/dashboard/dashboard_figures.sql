-- Every number in the fifteen metrics, with the text of its row and the name of its column.
WITH metric_rows (keyv, label_column, fields) AS (
    SELECT 'connecting_share', '-', to_json(m) FROM $connecting_share m
    UNION ALL SELECT 'topcityconv', 'dep_city_name', to_json(m) FROM $transfer_cities m
    UNION ALL SELECT 'predaytb', '-', to_json(m) FROM $lead_time_bands m
    UNION ALL SELECT 'obrt', 'triptype', to_json(m) FROM $trip_type_split m
    UNION ALL SELECT 'insure_sum', 'year', to_json(m) FROM $insurance_by_year m
    UNION ALL SELECT 'costhour', '-', to_json(m) FROM $trip_hours_bands m
    UNION ALL SELECT 'searchbuy_sum', '-', to_json(m) FROM $search_to_buy m
    UNION ALL SELECT 'searchtimes', '-', to_json(m) FROM $nonbuyer_search_bands m
    UNION ALL SELECT 'search_arrcity', 'cityname', to_json(m) FROM $searched_destinations m
    UNION ALL SELECT 'search_depcity', 'cityname', to_json(m) FROM $searched_origins m
    UNION ALL SELECT 'order_search_sum', 'sitem', to_json(m) FROM $searches_before_order_bands m
    UNION ALL SELECT 'order_search_diffday', 'diffdays', to_json(m) FROM $hesitation_bands m
    UNION ALL SELECT 'pricearea', 'pricearea', to_json(m) FROM $price_bands m
    UNION ALL SELECT 'depcitytop', 'cityname', to_json(m) FROM $booked_origins m
    UNION ALL SELECT 'arrcitytop', 'cityname', to_json(m) FROM $booked_destinations m
), cells AS (
    SELECT *, unnest(json_keys(fields)) AS measure FROM metric_rows
)
SELECT keyv, fields ->> label_column AS label, measure, (fields ->> measure)::BIGINT AS figure
FROM cells
WHERE measure <> label_column
