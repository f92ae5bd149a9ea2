-- Every metric as JSON. Patching an empty object leaves out the null fields.
WITH objects (keyv, fields) AS (
    SELECT 'connecting_share', to_json(m) FROM $connecting_share m
    UNION ALL SELECT 'predaytb', to_json(m) FROM $lead_time_bands m
    UNION ALL SELECT 'costhour', to_json(m) FROM $trip_hours_bands m
    UNION ALL SELECT 'searchbuy_sum', to_json(m) FROM $search_to_buy m
    UNION ALL SELECT 'searchtimes', to_json(m) FROM $nonbuyer_search_bands m
), elements (keyv, fields, measure, name) AS (
    SELECT 'topcityconv', to_json(m), city_num, dep_city_name FROM $transfer_cities m
    UNION ALL SELECT 'obrt', to_json(m), 0, triptype FROM $trip_type_split m
    UNION ALL SELECT 'insure_sum', to_json(m), 0, year FROM $insurance_by_year m
    UNION ALL SELECT 'search_arrcity', to_json(m), peoplesnum, cityname
    FROM $searched_destinations m
    UNION ALL SELECT 'search_depcity', to_json(m), peoplesnum, cityname FROM $searched_origins m
    UNION ALL SELECT 'order_search_sum', to_json(m), 0, sitem FROM $searches_before_order_bands m
    UNION ALL SELECT 'order_search_diffday', to_json(m), 0, diffdays FROM $hesitation_bands m
    UNION ALL SELECT 'pricearea', to_json(m), 0, pricearea FROM $price_bands m
    UNION ALL SELECT 'depcitytop', to_json(m), num, cityname FROM $booked_origins m
    UNION ALL SELECT 'arrcitytop', to_json(m), num, cityname FROM $booked_destinations m
), payloads (keyv, payload) AS (
    SELECT keyv, json_merge_patch('{}', fields)::VARCHAR FROM objects
    UNION ALL
    SELECT keyv,
           to_json(list(json_merge_patch('{}', fields) ORDER BY measure DESC, name))::VARCHAR
    FROM elements
    GROUP BY keyv
)
SELECT keyv, coalesce(payload, '[]') AS payload FROM $dashboard_keys LEFT JOIN payloads USING (keyv)
