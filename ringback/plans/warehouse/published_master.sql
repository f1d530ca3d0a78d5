-- The master call sheet as text, with '' for null.
SELECT coalesce(COLUMNS(*)::VARCHAR, '')
FROM (
    SELECT * REPLACE (
        if(sn_match, 'True', 'False') AS sn_match, if(valid_sn_cc, 'True', 'False') AS valid_sn_cc
    )
    FROM {{master_call_sheet}}
)
