-- uses: detail_answers
SELECT date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start,
    count(*) AS requests,
    count(answer) AS usable,
    count(*) FILTER (http_status = 404) AS not_found,
    count(*) FILTER (http_status = 429) AS throttled,
    requests - usable - not_found - throttled AS other_failures,
    count(*) FILTER (epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000) AS landed_late
FROM detail_answers
GROUP BY hour_start
