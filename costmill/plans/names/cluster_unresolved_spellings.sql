-- uses: unresolved_spellings
WITH RECURSIVE spellings AS (
    SELECT *, regexp_replace(normalized, '[^0-9]', '', 'g') AS digits,
           [normalized[:i - 1] || normalized[i + 1:] FOR i IN range(1, length(normalized) + 1)] AS shortened
    FROM unresolved_spellings
), links AS (
    SELECT dim, a.normalized AS here, b.normalized AS there
    FROM spellings a JOIN spellings b USING (dim, digits)
    WHERE list_contains(a.shortened, b.normalized) OR list_contains(b.shortened, a.normalized)
       OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.shortened, b.shortened)])
), reach(dim, normalized, here) AS (
    SELECT dim, normalized, normalized FROM spellings
    UNION SELECT dim, normalized, there FROM reach JOIN links USING (dim, here)
)
SELECT r.dim, r.normalized, max(mentions) FILTER (here = r.normalized) AS mentions, min(here) AS group_label,
       count(*) AS group_size, sum(s.mentions)::BIGINT AS group_mentions
FROM reach r JOIN spellings s ON s.dim = r.dim AND s.normalized = here GROUP BY ALL
