-- needs: chunk_candidates
-- Chunks passing both quality rules: a chunk id, and a non-empty embedding text.
SELECT * FROM chunk_candidates WHERE chunk_id IS NOT NULL AND coalesce(length(chunk_to_embed) > 0, false)
