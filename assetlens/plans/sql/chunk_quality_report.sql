-- needs: chunk_candidates
-- Passed and failed candidates per quality rule.
SELECT 'chunk_id_not_null' AS rule,
       count(*) FILTER (WHERE chunk_id IS NOT NULL)::BIGINT AS passed_rows,
       count(*) FILTER (WHERE chunk_id IS NULL)::BIGINT AS failed_rows
FROM chunk_candidates
UNION ALL
SELECT 'chunk_to_embed_not_empty',
       count(*) FILTER (WHERE coalesce(length(chunk_to_embed) > 0, false))::BIGINT,
       count(*) FILTER (WHERE NOT coalesce(length(chunk_to_embed) > 0, false))::BIGINT
FROM chunk_candidates
