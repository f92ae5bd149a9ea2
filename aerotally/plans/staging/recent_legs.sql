-- International legs filed at most six months before the reporting day.
SELECT * FROM $dated_legs WHERE order_day >= DATE '2024-08-31' - INTERVAL 6 MONTH
