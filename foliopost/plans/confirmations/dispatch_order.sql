SELECT account,
    row_number() OVER (
        PARTITION BY account ORDER BY kind <> 'sip_single', kind = 'lumpsum', n_items DESC, client_pos) AS send_no,
    ucc, investor, kind, n_items, client_pos
FROM messages
