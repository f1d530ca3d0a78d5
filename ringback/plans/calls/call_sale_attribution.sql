-- Each call beside all earlier sales of its phone, of which the newest is kept.
WITH attributed AS (
    SELECT c.id AS call_id, c.created_at AS called_at, s.id AS sale_id, s.created_at AS sold_at
    FROM {{current_calls}} c
    LEFT JOIN {{sale_rows}} s
        ON nullif(s.digits, '') = regexp_replace(coalesce(c.phone, ''), '\P{Nd}', '', 'g')
        AND s.created_at <= c.created_at
    QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY s.created_at DESC, s.id DESC) = 1
)
SELECT
    call_id,
    sale_id,
    (epoch_us(called_at) - epoch_us(sold_at)) // 1000000 AS seconds_after_sale,
    if(sale_id IS NULL, NULL, row_number() OVER attempts) AS attempt_no
FROM attributed
WINDOW attempts AS (PARTITION BY sale_id ORDER BY called_at, call_id)
