-- uses: responses
SELECT
    endpoint, time_bucket(INTERVAL 5 MINUTE, fetched_at) AS window_start, count(*) AS responses,
    count(*) FILTER (reason = 'http_status') AS http_failures,
    count(*) FILTER (reason = 'bad_json') AS bad_bodies,
    count(*) FILTER (reason IS NULL AND len(docs) = 0) AS empty_responses,
    coalesce(sum(len(docs)) FILTER (reason IS NULL), 0)::BIGINT AS item_count
FROM responses
GROUP BY ALL
