-- uses: unresolved_spellings
-- Every unresolved spelling against every name. DuckDB's levenshtein counts bytes, so each character
-- becomes one byte first: its number among the spelling's characters, or 1 if the spelling lacks it.
SELECT s.dim, s.normalized, value AS candidate,
       levenshtein(
           array_to_string([chr(list_position(alphabet, c) + 1) FOR c IN regexp_extract_all(s.normalized, '.')], ''),
           array_to_string([chr(coalesce(list_position(alphabet, c), 0) + 1) FOR c IN regexp_extract_all(f.normalized, '.')], '')
       )::INT AS distance
FROM (SELECT *, list_distinct(regexp_extract_all(normalized, '.')) AS alphabet FROM unresolved_spellings) s
JOIN dimension_values USING (dim)
JOIN normal_forms f ON raw = value
