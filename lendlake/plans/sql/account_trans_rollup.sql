-- uses: trans_signed_flags
SELECT flags.account_id, num_trans, total_actual_amount, min_balance,
       COLUMNS('^(type|operation)_'), if(has_partner, 'Partner', 'Single') AS account_type
FROM (
    SELECT account_id, count(*) AS num_trans,
           round(sum(actual_amount::DECIMAL(38, 6)), 2)::DOUBLE AS total_actual_amount,
           sum(COLUMNS('^(type|operation)_'))::BIGINT
    FROM trans_signed_flags
    GROUP BY account_id
) flags
JOIN (
    SELECT account_id, min(balance) AS min_balance, bool_or(bank IS NOT NULL) AS has_partner
    FROM bank_trans
    GROUP BY account_id
) others ON flags.account_id IS NOT DISTINCT FROM others.account_id
