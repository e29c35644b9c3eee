WITH delays AS (
    SELECT account, product, CAST(floor((epoch_us(sent) - epoch_us(arrived)) / 1e6) AS BIGINT) AS delay
    FROM (SELECT account, product, ref_no, min(received_at) AS arrived FROM feed GROUP BY ALL)
    JOIN (SELECT account, product, ref_no, min(sent_at) AS sent FROM sent_ledger GROUP BY ALL)
        USING (account, product, ref_no)
)
SELECT account, product, count(*) AS n_items,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_seconds,
    list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_seconds,
    max(delay) AS max_seconds, count(*) FILTER (delay > 604800) AS n_over_week
FROM delays
GROUP BY account, product
