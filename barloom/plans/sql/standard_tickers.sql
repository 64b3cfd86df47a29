-- The standard form of every `spelling` in `spellings`.
SELECT DISTINCT
    spelling,
    regexp_replace(spelling, '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g') AS stripped,
    upper(stripped) AS standard
FROM spellings
