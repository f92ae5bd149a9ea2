-- Buyers of each starting month who buy in each later month.
WITH legs AS (SELECT * FROM $dated_legs WHERE user_id IS NOT NULL AND order_day IS NOT NULL),
members AS (
    SELECT user_id, date_trunc('month', min(order_day))::DATE AS cohort_month FROM legs GROUP BY ALL
), cohorts AS (
    SELECT cohort_month, count(*) AS cohort_buyers FROM members GROUP BY ALL
)
SELECT cohort_month,
       date_diff('month', cohort_month, order_day)::INTEGER AS months_since,
       count(DISTINCT user_id) AS buyers,
       cohort_buyers,
       buyers / cohort_buyers AS retention
FROM legs JOIN members USING (user_id) JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_buyers
