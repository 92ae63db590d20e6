SELECT *, '"(?:[^"]|"")*"|[^"' || sep || ']*' AS field
FROM (VALUES
    ('district.csv', 'district', ',', 'issiiiiiidisdisi'),
    ('client.csv', 'client', ';', 'iii'),
    ('account.csv', 'account', ';', 'iiis'),
    ('relationship.csv', 'relationship', ';', 'iiis'),
    ('card.csv', 'card', ';', 'iiss'),
    ('loan.csv', 'loan', ';', 'iiidiis'),
    ('order.csv', 'orderlist', ',', 'iisids'),
    ('trans.csv', 'trans', ';', 'iiissddss')
) AS files(file_name, table_name, sep, layout)
