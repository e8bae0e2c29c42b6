-- uses: checked_fetches
SELECT time_bucket(INTERVAL 15 MINUTES, fetched_at) - to_minutes(back) AS window_start,
    count(*) AS fetch_count, count(*) FILTER (is_good) AS good_count,
    count(*) FILTER (outcome = 'http_error') AS http_errors,
    fetch_count - good_count - http_errors AS bad_bodies,
    (http_errors + bad_bodies) / fetch_count AS failure_share
FROM checked_fetches, unnest([0, 15, 30, 45]) AS _(back)
GROUP BY window_start
