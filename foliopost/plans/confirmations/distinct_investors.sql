SELECT account, ucc, investor, bool_or(coalesce(trim(email, ' '), '') <> '') AS has_email
FROM clients JOIN due USING (account, ucc)
WHERE product = 'lumpsum' AND in_week AND trim(investor, ' ') <> ''
GROUP BY account, ucc, investor
