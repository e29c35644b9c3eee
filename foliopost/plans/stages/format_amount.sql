SELECT row_pos, amount, amount_text FROM feed WHERE product = 'lumpsum'
