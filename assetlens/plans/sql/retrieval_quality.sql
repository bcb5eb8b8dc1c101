-- needs: retrieve_passages
SELECT question_id, relevant, found, CASE WHEN relevant > 0 THEN found / relevant END AS recall,
       CASE WHEN relevant > 0 THEN coalesce(1 / best_rank, 0) END AS reciprocal_rank, CASE WHEN relevant > 0 THEN dcg / ideal END AS ndcg
FROM (SELECT question_id, count(*) FILTER (grade > 0) AS relevant, count(rank) FILTER (grade > 0) AS found, min(rank) FILTER (grade > 0) AS best_rank,
             coalesce(sum((2 ** grade - 1) / log2(rank + 1)), 0) AS dcg, sum((2 ** grade - 1) / log2(place + 1)) FILTER (place <= 10) AS ideal
      FROM (SELECT l.*, r.rank, row_number() OVER (PARTITION BY l.question_id ORDER BY l.grade DESC) AS place
            FROM relevance_labels l LEFT JOIN retrieve_passages r USING (question_id, chunk_id))
      GROUP BY question_id)
