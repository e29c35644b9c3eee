SELECT account, report, row_pos, code_cell AS ucc, investor, email, mobile, scheme, installment_amt, submission_date,
    start_date, reg_no, status, investment_amt, transaction_date, order_no, txn_type, channel
FROM current_sheet_rows
WHERE below_header
