-- However the calls arrive, the stream ends with the sessions of the whole log.
SELECT * FROM {{redial_sessions}}
