-- Every leg with the groups of its transaction types.
SELECT leg.*, last_day(price_date) AS month_end, coalesce(groups, []) AS groups,
       list_contains(groups, 'Switches') AND transaction_sub_type_code = '40A' AS is_switch
FROM fund_tx leg
LEFT JOIN (SELECT sub_type_code, type_code, transaction_type_code, list(group_name) AS groups
           FROM lookups WHERE kind = 'tx_type' GROUP BY ALL) types
  ON sub_type_code = transaction_sub_type_code AND type_code = ref_type
 AND types.transaction_type_code = leg.transaction_type_code
