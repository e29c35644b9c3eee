SELECT account, report, row_pos, cells FROM current_sheet_rows WHERE report = 'clients' AND NOT is_skipped
