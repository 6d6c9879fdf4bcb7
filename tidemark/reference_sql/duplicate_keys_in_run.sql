SELECT run_id, record_id, any_value(module) AS module, count(*) AS copies,
       count(DISTINCT payload) = 1 AS same_payload, max(seq) AS winner_seq
FROM rec_batch WHERE record_id IS NOT NULL GROUP BY run_id, record_id HAVING count(*) >= 2
