-- uses: matched_rows
SELECT ingest_seq, template_id, is_novel FROM matched_rows WHERE log_message != ''
