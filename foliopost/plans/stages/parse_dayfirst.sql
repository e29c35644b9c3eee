SELECT row_pos, submission_date, submitted_at, start_date, start_day FROM sips
