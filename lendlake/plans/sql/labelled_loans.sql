SELECT *, CASE WHEN status IN ('A', 'C') THEN 0 WHEN status IN ('B', 'D') THEN 1 END AS defaulter
FROM bank_loan
