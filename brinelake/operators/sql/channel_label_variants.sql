-- Raw channel spellings among rows passing the silver rule, with the cleaned label.
SELECT channel AS raw_channel, upper(ltrim(rtrim(channel, ' '), ' ')) AS clean_channel, count(*) AS rows
FROM fields WHERE sale_id IS NOT NULL AND price > 0
GROUP BY ALL
