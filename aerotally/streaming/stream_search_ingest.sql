-- The search log without its copies, with each row's day.
SELECT DISTINCT * EXCLUDE (dt) FROM $dated_search_log
