-- The searches that count, with their day, which is null if malformed.
SELECT * FROM $dated_search_log WHERE interroute = 'false'
