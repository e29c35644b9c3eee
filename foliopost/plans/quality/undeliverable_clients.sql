WITH answers AS (
    SELECT translate(trim(address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS box, valid_from,
        CASE WHEN reply LIKE '2%' AND coalesce(trim(bounce, ' '), '') = '' THEN 'accepted'
             WHEN reply LIKE '2%' THEN 'bounced' WHEN reply LIKE '5%' THEN 'refused' ELSE 'deferred' END AS outcome,
        row_number() OVER (ORDER BY valid_from, answer_id) AS turn
    FROM mail_answers
    WHERE valid_from <= '2024-01-29 09:00:00'
),
judged AS (
    SELECT c.*, coalesce((SELECT arg_max(outcome, turn) FROM answers a WHERE a.box = c.box), 'accepted') AS outcome
    FROM (
        SELECT *, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS box
        FROM clients
    ) c
)
SELECT account, ucc, investor, trim(email, ' ') AS to_address, mobile, outcome,
    (
        SELECT min(valid_from) FROM answers a
        WHERE a.box = j.box AND a.outcome IN ('refused', 'bounced')
            AND NOT EXISTS (FROM answers b WHERE b.box = a.box AND b.turn > a.turn AND b.outcome = 'accepted')
    ) AS failing_since,
    (
        SELECT arg_max(trim(email, ' '), client_pos) FROM judged o
        WHERE o.account = j.account AND o.ucc = j.ucc AND o.outcome = 'accepted'
            AND regexp_full_match(trim(email, ' '), '[A-Za-z0-9._+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+')
    ) AS other_address
FROM judged j SEMI JOIN contacts USING (client_pos)
WHERE outcome IN ('refused', 'bounced')
