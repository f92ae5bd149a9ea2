-- Once it has caught up, the stream agrees with the batch job.
SELECT * FROM $connecting_share
