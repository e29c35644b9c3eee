WITH RECURSIVE marks AS (
    SELECT client_pos, unnest([
        CASE WHEN trim(ucc, ' ') <> '' THEN ['code', account, ucc] END,
        CASE WHEN name <> '' AND trim(mobile, ' ') <> '' THEN ['mobile', name, trim(mobile, ' ')] END,
        CASE WHEN name <> '' AND box <> '' AND box NOT LIKE '%.invalid' THEN ['email', name, box] END]) AS mark
    FROM (
        SELECT *, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS box,
            lower(regexp_replace(trim(investor, ' '), ' +', ' ', 'g')) AS name
        FROM client_list
    )
),
links AS (SELECT DISTINCT a.client_pos AS here, b.client_pos AS there FROM marks a JOIN marks b USING (mark)),
reached (client_pos, here) AS (
    SELECT client_pos, client_pos FROM client_list
    UNION
    SELECT client_pos, there FROM reached JOIN links USING (here)
)
SELECT identity_id, count(*) AS n_rows, count(DISTINCT (account, ucc)) FILTER (trim(ucc, ' ') <> '') AS n_clients,
    arg_max(investor, client_pos) FILTER (trim(investor, ' ') <> '') AS investor,
    arg_max(email, client_pos) FILTER (trim(email, ' ') <> '') AS email
FROM (SELECT client_pos, min(here) AS identity_id FROM reached GROUP BY client_pos) JOIN client_list USING (client_pos)
GROUP BY identity_id
