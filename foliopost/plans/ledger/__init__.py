"""The ledger of sent confirmations. An *item* is a single SIP registration or order within an account."""
