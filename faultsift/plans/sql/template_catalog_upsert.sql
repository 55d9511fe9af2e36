-- uses: matched_rows, template_store_audit
SELECT template_id, template, false AS is_new, matched_lines AS added_lines,
    matched_lines + trained_lines AS size
FROM template_store_audit
WHERE in_model
UNION ALL
SELECT (SELECT coalesce(max(template_id), 0) FROM template_store_audit)
        + row_number() OVER (ORDER BY min(ingest_seq)),
    signature, true, count(*), count(*)
FROM matched_rows
WHERE template_id = -1
GROUP BY signature
