WITH closing AS (
    SELECT account_id, try_strptime(printf('19%06d', date), '%Y%m%d')::DATE AS day,
           arg_max(balance, trans_id) AS balance
    FROM bank_trans
    WHERE account_id IS NOT NULL AND balance IS NOT NULL
      AND date BETWEEN 0 AND 999999 AND day IS NOT NULL
    GROUP BY account_id, day
), starts AS (
    SELECT account_id, day AS start_date
    FROM closing
    QUALIFY balance < 0 AND lag(balance, 1, 0) OVER (PARTITION BY account_id ORDER BY day) >= 0
), spans AS (
    SELECT s.account_id, start_date, min(c.day) AS end_date
    FROM starts s
    LEFT JOIN closing c ON c.account_id = s.account_id AND c.day > start_date AND c.balance >= 0
    GROUP BY s.account_id, start_date
)
SELECT account_id, start_date, end_date, min(balance) AS lowest_balance,
       (end_date - start_date)::INTEGER AS days
FROM spans
JOIN closing USING (account_id)
WHERE day >= start_date AND (end_date IS NULL OR day < end_date)
GROUP BY account_id, start_date, end_date
