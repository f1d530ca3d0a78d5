-- Each sale's own team leader, or else that of its registration.
SELECT
    s.id AS sale_id,
    s.survey_id,
    coalesce(nullif(s.team_leader, 'blank'), r.team_leader) AS team_leader,
    nullif(s.team_leader, 'blank') IS NULL AND r.team_leader IS NOT NULL AS leader_filled
FROM {{sale_rows}} s
LEFT JOIN registrations_surveys r ON r.id = s.survey_id
