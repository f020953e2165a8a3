SELECT date_trunc('week', export_time)::DATE AS week_start, agency, count(*) AS export_count,
       count(*) FILTER (received_at > exported_at + INTERVAL 24 HOUR) AS late_count,
       floor(max(epoch_us(received_at) - epoch_us(exported_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM exports
GROUP BY ALL
