{weather_rows}
SELECT fetch_id, feed_key, fetched_at, status_code, reason FROM wc WHERE reason IS NOT NULL
