-- The cleaned rows that occur more than once.
SELECT * EXCLUDE (sn_match, valid_sn_cc), count(*) AS copies
FROM {{normalized_sheet}}
GROUP BY ALL
HAVING count(*) > 1
