-- The paths of the recent orders.
WITH legs AS $recent_legs
SELECT * FROM $paths_of_legs
