-- uses: resolve_names
SELECT dim, normalized, sum(mentions)::BIGINT AS mentions
FROM resolve_names JOIN normal_forms ON raw = text WHERE name IS NULL AND normalized != '' GROUP BY ALL
