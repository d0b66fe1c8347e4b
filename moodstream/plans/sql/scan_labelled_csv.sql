SELECT file_id, line_no, numbers[1] AS id, numbers[2] AS class, texts[3] AS text,
       CASE WHEN NOT is_sound THEN 'broken'
            WHEN len(texts) = 3 AND id IS NOT NULL AND class IS NOT NULL THEN 'ok' ELSE 'partial' END AS status
FROM csv_records WHERE source = 'corpus'
