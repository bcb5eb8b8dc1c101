-- needs: chunk_candidates, search_chunks
-- Exact top-10 by cosine per question (scores tied to 9 places rank by chunk id), with citations.
WITH q AS (
  SELECT question_id, embedding::DOUBLE[] AS v FROM search_questions
  WHERE embedding IS NOT NULL AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
), x AS (
  SELECT chunk_id, embedding::DOUBLE[] AS v FROM index_vectors WHERE list_bool_or(list_transform(embedding, lambda x: x <> 0))
), scored AS (
  SELECT q.question_id, x.chunk_id, list_cosine_similarity(q.v, x.v) AS score FROM q CROSS JOIN x
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, chunk_id) AS rank FROM scored
), cites AS (
  SELECT chunk_id, max(source_uri) AS source_uri, max(chunk_pages) AS chunk_pages FROM search_chunks GROUP BY chunk_id
)
SELECT r.question_id, r.rank::INTEGER AS rank, r.chunk_id, r.score, c.source_uri, c.chunk_pages
FROM ranked r LEFT JOIN cites c ON r.chunk_id = c.chunk_id
WHERE r.rank <= 10
