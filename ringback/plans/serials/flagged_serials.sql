-- The rows of raw_sheet, which the enclosing statement defines, with cleaned serials and flags.
WITH separated AS (
    SELECT *, regexp_replace(upper(coalesce(sn_cc, '')), '[,&/]|AND', ' ', 'g') AS typed
    FROM raw_sheet
),
unlabelled AS (
    SELECT * EXCLUDE (typed), coalesce(array_to_string(
        [word FOR word IN regexp_extract_all(typed, '[\pL\pN_]+') IF word <> 'SN'], ' '
    ), '') AS words
    FROM separated
),
cleaned AS (
    SELECT * EXCLUDE (words) REPLACE (
        coalesce(regexp_replace(split_part(sn_mode, '-', 1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '')
            AS sn_mode,
        if(
            regexp_matches(upper(sn_cc), 'TEST|FULLY VERIFIED|DISTRITO|NANDI|SABON|INCHWARA'),
            '',
            trim(regexp_replace(words, '[^A-Z0-9]+', ' ', 'g'))
        ) AS sn_cc
    )
    FROM unlabelled
)
SELECT
    *,
    sn_mode = sn_cc AS sn_match,
    NOT contains(sn_cc, ' ') AND length(sn_cc) BETWEEN 5 AND max(length(sn_mode)) OVER ()
        AS valid_sn_cc
FROM cleaned
