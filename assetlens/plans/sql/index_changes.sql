-- needs: chunk_candidates, search_chunks
-- Inserts, updates and deletes that bring the index level with the chunk texts.
WITH s AS (SELECT chunk_id, max(chunk_to_embed) AS chunk_to_embed FROM search_chunks GROUP BY chunk_id)
SELECT coalesce(s.chunk_id, i.chunk_id) AS chunk_id,
       CASE WHEN i.chunk_id IS NULL THEN 'insert' WHEN s.chunk_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       s.chunk_to_embed
FROM s FULL JOIN index_vectors i ON s.chunk_id = i.chunk_id
WHERE i.chunk_id IS NULL OR s.chunk_id IS NULL OR s.chunk_to_embed IS DISTINCT FROM i.chunk_to_embed
