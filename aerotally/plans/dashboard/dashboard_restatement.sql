-- Every figure of the dashboard, from the tables as given and from the corrected ones.
WITH merged_orders AS MATERIALIZED $order_changes_merge,
replaced_legs AS MATERIALIZED $leg_feed_replace,
given AS $dashboard_figures,
corrected AS (
    WITH airline_orders AS (FROM merged_orders), order_legs AS (FROM replaced_legs)
    FROM $dashboard_figures
)
SELECT coalesce(given.keyv, corrected.keyv) AS keyv,
       coalesce(given.label, corrected.label) AS label,
       coalesce(given.measure, corrected.measure) AS measure,
       given.figure AS value_before,
       corrected.figure AS value_after,
       given.figure IS DISTINCT FROM corrected.figure AS changed
FROM given
FULL JOIN corrected
  ON given.keyv = corrected.keyv AND given.measure = corrected.measure
 AND given.label IS NOT DISTINCT FROM corrected.label
