-- The contacts per question and choice, over those who made any choice.
WITH last_answers AS (
    SELECT contact_id, survey_question_id AS question_id, arg_max_null(answer, id) AS answer
    FROM survey_responses
    WHERE contact_id IS NOT NULL
    GROUP BY ALL
),
unwrapped AS (SELECT *, regexp_replace(answer, '^\[''(.*)''\]$', '\1') AS inside FROM last_answers),
pieces AS (
    SELECT *, unnest(if(inside = answer, [answer], string_split(inside, ''', '''))) AS piece
    FROM unwrapped
),
choices AS (
    SELECT
        contact_id,
        question_id,
        upper(regexp_replace(piece, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS choice
    FROM pieces
    WHERE choice NOT IN ('', 'BLANK', '[]')
),
bases AS (SELECT question_id, count(DISTINCT contact_id) AS base FROM choices GROUP BY ALL)
SELECT
    question_id,
    choice,
    question,
    count(DISTINCT contact_id) AS contact_count,
    count(DISTINCT contact_id) / base AS share
FROM choices
JOIN bases USING (question_id)
JOIN survey_questions ON id = question_id
GROUP BY question_id, choice, question, base
