-- Walks backwards, one step at a time, from the phones that were never corrected.
WITH RECURSIVE date_texts AS (SELECT call_max_date AS raw_text FROM call_sheet_archive),
noted AS (
    SELECT
        regexp_replace(coalesce(phone, ''), '\P{Nd}', '', 'g') AS phone,
        regexp_replace(coalesce(cc_phone, ''), '\P{Nd}', '', 'g') AS next_phone,
        parsed
    FROM call_sheet_archive
    LEFT JOIN {{parsed_dates}} ON raw_text = call_max_date
),
corrections AS (
    SELECT phone, first(next_phone ORDER BY parsed DESC NULLS LAST, next_phone DESC) AS next_phone
    FROM noted
    WHERE phone <> '' AND next_phone NOT IN ('', phone)
    GROUP BY phone
),
walks(phone, current_phone, hops) AS (
    SELECT phone, next_phone, 1 FROM corrections
    WHERE next_phone NOT IN (SELECT phone FROM corrections)
    UNION ALL
    SELECT c.phone, current_phone, hops + 1
    FROM corrections c
    JOIN walks w ON w.phone = c.next_phone
)
SELECT phone, next_phone, current_phone, hops, current_phone IS NULL AS loops
FROM corrections
LEFT JOIN walks USING (phone)
