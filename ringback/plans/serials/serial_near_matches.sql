-- Brute force: the edit distance of every unknown serial to every registered one.
WITH registered AS {{registration_rows}},
captured AS (
    SELECT DISTINCT sn_cc, regexp_replace(coalesce(phone, ''), '\P{Nd}', '', 'g') AS digits
    FROM {{serial_check}}
    WHERE valid_sn_cc AND NOT EXISTS (SELECT 1 FROM registered WHERE serial = sn_cc)
)
SELECT
    c.sn_cc AS captured_serial,
    r.serial AS registered_serial,
    max(r.id) AS survey_id,
    bool_or(c.digits = r.digits AND c.digits <> '') AS same_phone
FROM captured c
-- DuckDB counts edits in bytes, so give every other character a one-byte stand-in.
JOIN registered r ON levenshtein(c.sn_cc, regexp_replace(r.serial, '[^A-Z0-9]', '?', 'g')) = 1
GROUP BY ALL
