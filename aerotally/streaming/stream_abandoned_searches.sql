-- Days on which a device searched and that no purchase followed within three days.
SELECT phoneid, search_day, count(*) AS searches
FROM $scoped_searches
WHERE phoneid IS NOT NULL
  AND search_day IS NOT NULL
  AND NOT EXISTS (
      FROM $dated_orders
      WHERE orderstatue IN ('5', '52', '53', '71', '73', '74', '75')
        AND user_id = phoneid
        AND order_day BETWEEN search_day AND search_day + 3
  )
GROUP BY ALL
