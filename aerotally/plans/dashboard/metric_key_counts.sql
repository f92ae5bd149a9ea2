-- Rows under each key that is stored or that the dashboard expects.
SELECT keyv,
       (SELECT count(*) FROM metric_store stored WHERE stored.keyv = known.keyv) AS stored_rows,
       keyv IN $dashboard_keys AS dashboard_key
FROM (SELECT keyv FROM metric_store UNION $dashboard_keys) known
