-- Rows per canonical label and the number of raw spellings (null counted once).
SELECT lower(regexp_replace(species, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS label, count(*) AS rows,
       count(DISTINCT species) + max(CASE WHEN species IS NULL THEN 1 ELSE 0 END) AS spellings
FROM specimens GROUP BY 1
