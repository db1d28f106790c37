-- uses: typed_legs
WITH legs AS (FROM typed_legs WHERE is_switch AND net_amount != 0)
SELECT policy_id, policy_transaction_number, transaction_reference_number, fund_id, price_date,
       net_amount,
       CASE WHEN policy_transaction_number IS NULL THEN 'no_number'
            WHEN EXISTS (FROM legs other
                         WHERE other.policy_id = leg.policy_id
                           AND other.policy_transaction_number = leg.policy_transaction_number
                           AND sign(other.net_amount) = -sign(leg.net_amount))
            THEN 'amount_differs'
            ELSE 'no_opposite'
       END AS reason
FROM legs leg
WHERE NOT EXISTS (FROM legs other
                  WHERE other.policy_id = leg.policy_id
                    AND other.policy_transaction_number = leg.policy_transaction_number
                    AND other.net_amount = -leg.net_amount)
