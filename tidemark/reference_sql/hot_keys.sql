SELECT module, rank::INT AS rank, record_id, lines FROM (
  SELECT module, record_id, count(*) AS lines,
         row_number() OVER (PARTITION BY module ORDER BY count(*) DESC, record_id) AS rank
  FROM rec WHERE record_id IS NOT NULL GROUP BY module, record_id)
WHERE rank <= 20
