SELECT file_id, line_no, texts[1] AS text, numbers[2] AS pred, numbers[3] AS hand,
       CASE WHEN NOT is_sound THEN 'broken'
            WHEN len(texts) = 3 AND pred IS NOT NULL AND hand IS NOT NULL THEN 'ok' ELSE 'partial' END AS status
FROM csv_records WHERE source = 'audit'
