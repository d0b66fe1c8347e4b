WITH contributions AS (
    SELECT post_id, predicted, term, weight * count(*) AS contribution
    FROM (SELECT post_id, predicted, unnest(tokens) AS term FROM first_deliveries) JOIN current_terms USING (term)
    GROUP BY post_id, predicted, term, weight
)
SELECT post_id, row_number() OVER (PARTITION BY post_id ORDER BY abs(contribution) DESC, term)::INT AS rank,
       term, contribution, predicted
FROM contributions QUALIFY rank <= 3
