SELECT model_id, (SELECT count(*) FROM model_terms t WHERE t.model_id = m.model_id) AS n_terms, intercept,
       (SELECT count(*) FROM labelled_posts p JOIN text_margins s ON s.text IS NOT DISTINCT FROM p.text
        WHERE s.model_id = m.model_id AND margin > 0) AS n_positive
FROM saved_models m
