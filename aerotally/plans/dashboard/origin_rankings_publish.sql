-- The metric store with each origin's fifteen most searched destinations.
WITH routes AS (
    SELECT depcity, arrcity, count(*) AS timesnum
    FROM $scoped_searches
    WHERE depcity IN (SELECT airportcode FROM airport_info)
      AND arrcity IN (SELECT airportcode FROM airport_info)
    GROUP BY ALL
), entries AS (
    SELECT 'topdest:' || depcity AS keyv,
           to_json(
               list({arrcity: arrcity, timesnum: timesnum} ORDER BY timesnum DESC, arrcity)[:15]
           )::VARCHAR AS payload
    FROM routes
    GROUP BY depcity
)
SELECT keyv, payload FROM metric_store ANTI JOIN entries USING (keyv)
UNION ALL
SELECT keyv, payload FROM entries
