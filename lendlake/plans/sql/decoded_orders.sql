SELECT bank_order.*, purpose
FROM bank_order
-- What a standing order pays for.
LEFT JOIN (VALUES
    ('pojistne', 'insurance payment'),
    ('sipo', 'household payment'),
    ('leasing', 'leasing'),
    ('uver', 'loan payment')
) AS purposes(code, purpose) ON lower(k_symbol) = code
