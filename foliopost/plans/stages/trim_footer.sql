SELECT account, report, row_pos, cells FROM current_sheet_rows WHERE NOT in_footer
