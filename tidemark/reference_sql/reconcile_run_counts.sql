SELECT v.run_id, v.module, count(l.seq) AS landed,
       count(l.seq) FILTER (WHERE l.page_no > v.last_page) AS beyond_terminal,
       count(l.seq) FILTER (WHERE l.page_no <= v.last_page) AS fetched,
       count(l.seq) FILTER (WHERE l.page_no <= v.last_page AND l.record_id IS NULL) AS keyless,
       count(l.seq) FILTER (WHERE l.page_no <= v.last_page AND l.record_id IS NOT NULL)
         - count(DISTINCT l.record_id) FILTER (WHERE l.page_no <= v.last_page) AS repeated,
       count(DISTINCT l.record_id) FILTER (WHERE l.page_no <= v.last_page) AS stored_keys
FROM verdicts v
LEFT JOIN (SELECT run_id, seq, page_no, record_id FROM rec UNION ALL SELECT run_id, seq, page_no, record_id FROM usr) l
  ON l.run_id = v.run_id
WHERE v.complete
GROUP BY v.run_id, v.module
