WITH judged AS (
    SELECT account, ucc, coalesce(trim(ucc, ' '), '') <> '' AS has_code,
        coalesce(trim(investor, ' '), '') <> '' AS has_name,
        translate(coalesce(trim(email, ' '), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS box,
        regexp_full_match(box, '[A-Za-z0-9._+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+') AS is_well_formed
    FROM client_list
)
SELECT account, count(*) AS n_rows, count(*) FILTER (NOT has_code) AS n_blank_code,
    count(*) FILTER (NOT has_name) AS n_blank_name, count(*) FILTER (box = '') AS n_blank_email,
    count(*) FILTER (box <> '' AND NOT is_well_formed) AS n_malformed,
    count(*) FILTER (has_code AND box <> '' AND n_codes > 1) AS n_shared,
    count(*) FILTER (has_code AND has_name AND is_well_formed) AS n_reachable
FROM (SELECT *, count(DISTINCT ucc) FILTER (has_code) OVER (PARTITION BY account, box) AS n_codes FROM judged)
GROUP BY account
