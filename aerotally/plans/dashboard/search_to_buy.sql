-- Searching devices without and with a recent purchase.
SELECT count_if(NOT bought)::BIGINT AS nobuyusers, count(*) FILTER (bought) AS buyusers
FROM $searching_devices
