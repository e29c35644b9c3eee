WITH RECURSIVE marks AS (
    SELECT client_pos, unnest([
        CASE WHEN trim(ucc, ' ') <> '' THEN ['code', account, ucc] END,
        CASE WHEN trim(mobile, ' ') <> '' THEN ['mobile', trim(mobile, ' ')] END,
        CASE WHEN box <> '' AND box NOT LIKE '%.invalid' THEN ['email', box] END]) AS mark
    FROM (
        SELECT *, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS box
        FROM client_list
    )
),
links AS (SELECT DISTINCT a.client_pos AS here, b.client_pos AS there FROM marks a JOIN marks b USING (mark)),
reached (client_pos, here) AS (
    SELECT client_pos, client_pos FROM client_list
    UNION
    SELECT client_pos, there FROM reached JOIN links USING (here)
)
SELECT client_pos, household_id, count(*) OVER household AS n_rows, count(DISTINCT account) OVER household AS n_accounts
FROM (SELECT client_pos, min(here) AS household_id FROM reached GROUP BY client_pos) JOIN client_list USING (client_pos)
WINDOW household AS (PARTITION BY household_id)
