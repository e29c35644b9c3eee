SELECT account, investor, product, own.ucc, shared.ucc AS recipient_ucc, shared.to_address AS recipient_email,
    own.to_address AS own_email, own.n_items,
    translate(trim(own_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        = translate(trim(recipient_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS same_mailbox
FROM messages own JOIN all_messages shared USING (account, investor, product)
WHERE shared.source = 'feed by name' AND own.ucc <> shared.ucc
