-- The first relation that holds between a row's two serials, counted per sheet.
WITH sheet AS (SELECT *, upper(sn_mode) AS recorded FROM {{master_call_sheet}})
SELECT
    source_callsheet,
    CASE
        WHEN sn_cc = '' THEN if(recorded = '', 'both_empty', 'not_captured')
        WHEN recorded = '' THEN 'not_recorded'
        WHEN sn_match THEN 'equal'
        WHEN sn_cc = recorded THEN 'case_only'
        WHEN replace(sn_cc, ' ', '') = recorded THEN 'spacing'
        WHEN list_contains(string_split(sn_cc, ' '), recorded) THEN 'among_several'
        WHEN length(sn_cc) >= 4 AND ends_with(recorded, sn_cc) THEN 'ending_only'
        -- DuckDB counts edits in bytes, so give every other character a one-byte stand-in.
        WHEN levenshtein(sn_cc, regexp_replace(recorded, '[^A-Z0-9 ]', '?', 'g')) = 1
            THEN 'one_edit'
        ELSE 'different'
    END AS reason,
    count(*) AS row_count,
    count(*) FILTER (valid_sn_cc) AS valid_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY source_callsheet) AS share
FROM sheet
GROUP BY source_callsheet, reason
