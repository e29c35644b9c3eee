WITH weekly AS (
    SELECT account, product, (week_start - DATE '2023-11-06') // 7 AS week_no, count(DISTINCT ucc) AS volume
    FROM due
    WHERE trim(ucc, ' ') <> '' AND event_date BETWEEN '2023-11-06' AND '2024-01-21'
    GROUP BY ALL
),
fitted AS (
    SELECT account, product, regr_slope(coalesce(volume, 0), week_no) AS b,
        regr_intercept(coalesce(volume, 0), week_no) AS a
    FROM (SELECT DISTINCT account, product, unnest(range(11)) AS week_no FROM weekly)
    LEFT JOIN weekly USING (account, product, week_no)
    GROUP BY account, product
)
SELECT account, product, CASE WHEN abs(b) > 1e-9 THEN b ELSE 0 END AS slope,
    CASE WHEN abs(a) > 1e-9 THEN a ELSE 0 END AS intercept,
    CASE WHEN a + 11 * b > 1e-9 THEN a + 11 * b ELSE 0 END AS forecast
FROM fitted
