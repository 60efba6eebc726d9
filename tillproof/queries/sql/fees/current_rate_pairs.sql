-- uses: selection_groups, rate_card_current
SELECT g.*, start_date, end_date, fee_card_present, fee_card_not_present
FROM selection_groups g JOIN rate_card_current r
  ON r.join_key = g.join_key AND trx_date BETWEEN start_date AND end_date
