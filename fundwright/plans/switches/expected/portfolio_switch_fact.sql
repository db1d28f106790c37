-- uses: monthly_switch_fact
SELECT * FROM monthly_switch_fact WHERE batch_id = 'SWITCH-2024-12'
