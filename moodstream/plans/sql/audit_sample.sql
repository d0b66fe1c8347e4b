SELECT post_id, day, predicted, value AS text, count(*) OVER stratum / least(count(*) OVER stratum, 50) AS weight
FROM first_deliveries WHERE len(tokens) > 0
WINDOW stratum AS (PARTITION BY day, predicted)
QUALIFY row_number() OVER (PARTITION BY day, predicted ORDER BY md5('42:' || post_id), post_id) <= 50
