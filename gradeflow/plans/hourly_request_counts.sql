-- Distinct requests per UTC hour of submission.
SELECT CAST(date_trunc('hour', submitted_at) AS TIMESTAMP) AS hour, count(DISTINCT request_id) AS requests
FROM scoring_requests
GROUP BY ALL
