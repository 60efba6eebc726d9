-- uses: selection_groups, prepared_snapshots
SELECT g.*, start_date, end_date, fee_card_present, fee_card_not_present
FROM selection_groups g JOIN prepared_snapshots r
  ON r.modified_at = selection AND r.join_key = g.join_key
 AND trx_date BETWEEN start_date AND end_date
