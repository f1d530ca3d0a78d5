-- Every phone with all the lesser phones that it can reach, of which the least names its cluster.
WITH RECURSIVE phone_lists AS (
    SELECT [regexp_replace(phone, '\P{Nd}', '', 'g') FOR phone IN raw_phones] AS phones
    FROM (
        SELECT [main_contact, alternative_phone_label] AS raw_phones FROM sales_verification
        UNION SELECT [phone, cc_phone, cc_alternative_phone] FROM call_sheet_archive
    )
),
links AS (
    SELECT DISTINCT a, b
    FROM (SELECT a, unnest(phones) AS b FROM (SELECT phones, unnest(phones) AS a FROM phone_lists))
    WHERE length(a) >= 9 AND length(b) >= 9
),
reach(phone, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a = min(b)
    UNION
    SELECT b, origin FROM reach JOIN links ON a = phone WHERE origin < b
),
clusters AS (SELECT phone, min(origin) AS cluster_phone FROM reach GROUP BY phone)
SELECT *, count(*) OVER (PARTITION BY cluster_phone) AS cluster_size FROM clusters
