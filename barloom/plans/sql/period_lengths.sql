SELECT * FROM (VALUES
    ('1d', 1, NULL), ('5d', 5, NULL),
    ('1mo', NULL, 1), ('3mo', NULL, 3), ('6mo', NULL, 6), ('1y', NULL, 12), ('5y', NULL, 60)
) AS lengths (period_code, dates, months)
