-- Each search with a device and a time, once.
SELECT DISTINCT * FROM $scoped_searches WHERE phoneid IS NOT NULL AND search_time IS NOT NULL
