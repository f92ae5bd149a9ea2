-- Searches filed at most six months before the reporting day.
SELECT * FROM $scoped_searches WHERE search_day >= DATE '2024-08-31' - INTERVAL 6 MONTH
