WITH stops AS (SELECT coalesce(list(word), []) AS stop_list FROM stop_words),
texts AS (
    SELECT value AS text FROM posts UNION SELECT text FROM labelled_posts UNION SELECT text FROM audit_sheet
),
text_words AS (
    SELECT text, stop_list, list_transform(
        regexp_extract_all(
            regexp_replace(
                regexp_replace(regexp_replace(coalesce(text, ''), $link_prefix, ''), $mention, '\1', 'g'),
                $hashtag, '', 'g'),
            '[A-Za-z]{3,}'),
        lambda w: lower(w)) AS words
    FROM texts, stops
),
text_tokens AS (
    SELECT text, words, list_filter(words, lambda w: NOT list_contains(stop_list, w)) AS tokens FROM text_words
),
text_margins AS (
    SELECT t.text, m.model_id, count(w.weight)::INT AS n_known,
           m.intercept + coalesce(sum(w.weight), 0) AS margin
    FROM (SELECT text, unnest(list_append(tokens, NULL)) AS word FROM text_tokens) t
    CROSS JOIN saved_models m
    LEFT JOIN model_terms w ON w.model_id = m.model_id AND w.term = t.word
    GROUP BY t.text, m.model_id, m.intercept
),
current_terms AS (
    SELECT term, weight FROM model_terms WHERE model_id = (SELECT max(model_id) FROM saved_models)
),
current_margins AS (
    SELECT text, n_known, margin, (margin > 0)::INT::DOUBLE AS predicted
    FROM text_margins WHERE model_id = (SELECT max(model_id) FROM saved_models)
),
feed AS (
    SELECT p.*, make_timestamp(epoch_us(received_at))::DATE AS day, t.words, t.tokens
    FROM posts p JOIN text_tokens t ON t.text IS NOT DISTINCT FROM p.value
),
feed_words AS (SELECT day, received_at, unnest(tokens) AS word FROM feed),
word_ranking AS (
    SELECT word, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, word)::INT AS rank
    FROM feed_words GROUP BY word
),
scored_feed AS (
    SELECT f.*, m.n_known, m.margin, m.predicted
    FROM feed f JOIN current_margins m ON m.text IS NOT DISTINCT FROM f.value
),
first_deliveries AS (
    SELECT * FROM scored_feed QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
),
corpus AS (
    SELECT p.*, t.tokens, (('0x' || md5('42:' || id)[:8])::BIGINT % 100)::INT AS bucket
    FROM labelled_posts p JOIN text_tokens t ON t.text IS NOT DISTINCT FROM p.text
),
corpus_counts AS (
    SELECT id, class, bucket, term, count(*) AS n
    FROM (SELECT id, class, bucket, unnest(tokens) AS term FROM corpus) GROUP BY ALL
),
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY sum(n) DESC, term) - 1)::INT AS term_index,
           sum(n)::BIGINT AS n_occurrences, count(*) AS n_rows
    FROM corpus_counts GROUP BY term HAVING count(*) >= 5 QUALIFY term_index < 2000
),
used_labels AS (SELECT * FROM audit_sheet WHERE isfinite(pred) AND isfinite(hand)),
settled_labels AS (
    SELECT post_id, hand AS label
    FROM (SELECT post_id, hand, count(*) AS n FROM audit_sheet WHERE hand IN (0, 1, 2) GROUP BY post_id, hand)
    QUALIFY n = max(n) OVER (PARTITION BY post_id) AND count(*) OVER (PARTITION BY post_id, n) = 1
),
audit_classes AS (
    SELECT class,
           count(*) FILTER (hand = class) AS n_true,
           count(*) FILTER (pred = class) AS n_predicted,
           count(*) FILTER (hand = class AND pred = class) AS n_correct
    FROM (SELECT hand AS class FROM used_labels UNION SELECT pred FROM used_labels), used_labels
    GROUP BY class
),
csv_fields AS (
    SELECT source, file_id, line_no,
           regexp_full_match(line, $field || '(,' || $field || ')*') AS is_sound,
           list_transform(
               regexp_extract_all(line || ',', $field || ',', 1),
               lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
           ) AS fields
    FROM (SELECT 'corpus' AS source, * FROM corpus_lines UNION ALL BY NAME SELECT 'audit' AS source, * FROM audit_lines)
    WHERE line_no <> 1 AND trim(line, ' ') <> ''
),
csv_records AS (
    SELECT source, file_id, line_no, is_sound, CASE WHEN is_sound THEN fields END AS texts,
           list_transform(texts, lambda f: CASE
               WHEN regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND isfinite(try_cast(f AS DOUBLE)) THEN try_cast(f AS DOUBLE) END) AS numbers
    FROM csv_fields
)
