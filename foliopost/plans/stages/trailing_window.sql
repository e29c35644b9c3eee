SELECT row_pos, account, ucc, reg_no, submitted_at FROM sips WHERE in_week
