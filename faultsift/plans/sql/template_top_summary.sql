-- uses: template_signatures
SELECT (row_number() OVER (ORDER BY size DESC, template))::INT AS rank,
    left(template, 80) AS template_start, size, size / sum(size) OVER () AS line_share
FROM template_signatures
QUALIFY rank <= 15
