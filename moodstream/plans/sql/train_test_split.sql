SELECT id, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split FROM corpus
