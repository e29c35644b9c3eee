SELECT account, report, row_pos, code_cell AS cell, ucc FROM current_sheet_rows WHERE below_header AND NOT in_footer
