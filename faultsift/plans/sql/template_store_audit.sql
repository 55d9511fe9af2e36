-- uses: template_match
SELECT template_id, model.template_id IS NOT NULL AS in_model,
    known.template_id IS NOT NULL AS is_known, template, trained_lines,
    count(ingest_seq) AS matched_lines, max(ingest_seq) AS last_ingest_seq
FROM log_templates model
FULL JOIN known_templates known USING (template_id)
LEFT JOIN template_match USING (template_id)
GROUP BY ALL
