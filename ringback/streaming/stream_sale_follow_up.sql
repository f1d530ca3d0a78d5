-- However the sales and calls arrive, the stream ends with the result for the whole tables.
SELECT * FROM {{sale_follow_up}}
