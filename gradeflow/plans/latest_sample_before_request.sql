-- Each distinct request with its winery's last lab sample received by then.
SELECT r.request_id, r.winery_id, r.submitted_at, s.sample_id, s.received_at, s.quality
FROM (SELECT DISTINCT request_id, winery_id, submitted_at FROM scoring_requests) r
LEFT JOIN LATERAL (
  SELECT sample_id, received_at, quality
  FROM wine_samples w
  WHERE w.winery_id = r.winery_id AND w.received_at <= r.submitted_at
  ORDER BY received_at DESC, sample_id DESC
  LIMIT 1) s ON true
