-- uses: name_distances
SELECT dim, normalized, row_number() OVER (PARTITION BY dim, normalized ORDER BY distance, candidate)::INT AS position,
       candidate, distance
FROM name_distances WHERE distance <= 2 QUALIFY position <= 3
