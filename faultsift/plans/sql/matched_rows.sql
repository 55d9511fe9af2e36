-- Every log row with its chosen template, found by trying all templates of its length.
-- uses: log_rows
WITH patterns AS (
    SELECT template_id, string_split(template, ' ') AS words FROM log_templates
), chosen AS (
    SELECT tokens, first(template_id ORDER BY
        len(list_filter(words, lambda word: word = '<*>')) DESC, template_id) AS chosen_id
    FROM (SELECT DISTINCT tokens FROM log_rows) JOIN patterns ON len(words) = len(tokens)
    WHERE list_bool_and(list_transform(words, lambda word, i: word IN ('<*>', tokens[i])))
    GROUP BY tokens
)
SELECT log_rows.*,
    CASE WHEN log_message != '' THEN coalesce(chosen_id, -1) END AS template_id,
    log_message != '' AND known.template_id IS NULL AS is_novel
FROM log_rows
LEFT JOIN chosen USING (tokens)
LEFT JOIN known_templates known ON known.template_id = chosen_id
