-- The serials of the archive, raw and cleaned.
WITH raw_sheet AS (
    SELECT phone, sn_mode AS raw_sn_mode, sn_cc AS raw_sn_cc, sn_mode, sn_cc FROM call_sheet_archive
)
SELECT * FROM {{flagged_serials}}
