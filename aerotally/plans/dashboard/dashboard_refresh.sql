-- The metric store after a refresh.
SELECT keyv, payload FROM metric_store ANTI JOIN $dashboard_keys USING (keyv)
UNION ALL
SELECT keyv, replace(payload, '"', '''') FROM $dashboard_json_export
