WITH
-- Characters Python's str.strip() removes: \t \n \v \f \r, \x1c-\x1f, space,
-- \x85, \xa0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' '
      || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196)
      || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)
      || chr(8239) || chr(8287) || chr(12288) AS chars
),
rec_lines AS (SELECT DISTINCT ON (seq) * FROM crm_records ORDER BY seq),
usr_lines AS (SELECT DISTINCT ON (seq) * FROM user_records ORDER BY seq),
-- Top-level fields as (key, JSON text) pairs; a repeated key keeps its last value.
rec_kv AS (
  SELECT l.*,
         coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT', false) AS is_object,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
              THEN list_zip(json_keys(payload), json_extract(payload, '$.*')) END AS kv
  FROM rec_lines l
),
rec_fields AS (
  SELECT *,
         list_filter(kv, lambda x: x[1] = 'id')[-1][2] AS j_id,
         list_filter(kv, lambda x: x[1] = 'Owner')[-1][2] AS j_o1,
         list_filter(kv, lambda x: x[1] = 'Contact_Owner')[-1][2] AS j_o2,
         list_filter(kv, lambda x: x[1] = 'Account_Owner')[-1][2] AS j_o3,
         list_filter(kv, lambda x: x[1] = 'Created_Time')[-1][2] AS j_ct,
         list_filter(kv, lambda x: x[1] = 'Modified_Time')[-1][2] AS j_mt
  FROM rec_kv
),
rec_text AS (
  SELECT f.*,
         nullif(trim(CASE json_type(j_id) WHEN 'VARCHAR' THEN json_extract_string(j_id, '$')
                                          WHEN 'NULL' THEN NULL ELSE j_id::VARCHAR END, ws.chars), '') AS record_id,
         CASE WHEN json_type(j_o1) = 'OBJECT' AND len(json_keys(j_o1)) > 0 THEN j_o1
              WHEN json_type(j_o2) = 'OBJECT' AND len(json_keys(j_o2)) > 0 THEN j_o2
              WHEN json_type(j_o3) = 'OBJECT' AND len(json_keys(j_o3)) > 0 THEN j_o3 END AS j_owner,
         trim(CASE WHEN json_type(j_ct) = 'VARCHAR' THEN json_extract_string(j_ct, '$') END, ws.chars) AS ct_text,
         trim(CASE WHEN json_type(j_mt) = 'VARCHAR' THEN json_extract_string(j_mt, '$') END, ws.chars) AS mt_text,
         CASE WHEN json_type(j_mt) IN ('BIGINT', 'UBIGINT') THEN j_mt::VARCHAR END AS mt_number
  FROM rec_fields f, ws
),
-- ISO 8601 (extended form, or a basic eight-digit date) and day-first text, split into parts.
rec_parts AS (
  SELECT *,
         regexp_extract(ct_text, '^(\d{4})-(\d\d)-(\d\d)(?:[T ](\d\d)(?::(\d\d)(?::(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d:\d\d)?)?$',
                        ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS ct_iso,
         regexp_extract(mt_text, '^(\d{4})-(\d\d)-(\d\d)(?:[T ](\d\d)(?::(\d\d)(?::(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d:\d\d)?)?$',
                        ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS mt_iso,
         regexp_extract(ct_text, '^(\d\d?)-(\d\d?)-(\d{4})\s+(\d\d?):(\d\d?)(?::(\d\d?))?$',
                        ['d', 'mo', 'y', 'h', 'mi', 's']) AS ct_dmy,
         regexp_extract(mt_text, '^(\d\d?)-(\d\d?)-(\d{4})\s+(\d\d?):(\d\d?)(?::(\d\d?))?$',
                        ['d', 'mo', 'y', 'h', 'mi', 's']) AS mt_dmy
  FROM rec_text
),
rec_times AS (
  SELECT *,
         CASE WHEN ct_iso.y <> '' AND TRY_CAST(ct_iso.y AS INT) >= 1 AND coalesce(TRY_CAST(ct_iso.h AS INT), 0) < 24
                   AND coalesce(TRY_CAST(ct_iso.mi AS INT), 0) < 60 AND coalesce(TRY_CAST(ct_iso.s AS INT), 0) < 60
                   AND (ct_iso.z IN ('', 'Z') OR (TRY_CAST(substr(ct_iso.z, 2, 2) AS INT) < 24 AND TRY_CAST(substr(ct_iso.z, 5, 2) AS INT) < 60))
              THEN TRY_CAST(ct_iso.y || '-' || ct_iso.mo || '-' || ct_iso.d || ' ' || coalesce(nullif(ct_iso.h, ''), '00')
                            || ':' || coalesce(nullif(ct_iso.mi, ''), '00') || ':' || coalesce(nullif(ct_iso.s, ''), '00')
                            || '.' || rpad(left(ct_iso.f, 6), 6, '0') AS TIMESTAMP)
                   - to_minutes(CASE WHEN ct_iso.z IN ('', 'Z') THEN 0
                                     ELSE (CASE WHEN left(ct_iso.z, 1) = '-' THEN -1 ELSE 1 END)
                                          * (TRY_CAST(substr(ct_iso.z, 2, 2) AS INT) * 60 + TRY_CAST(substr(ct_iso.z, 5, 2) AS INT)) END)
              WHEN ct_dmy.y <> '' AND TRY_CAST(ct_dmy.y AS INT) >= 1 AND TRY_CAST(ct_dmy.h AS INT) < 24 AND TRY_CAST(ct_dmy.mi AS INT) < 60
                   AND coalesce(TRY_CAST(ct_dmy.s AS INT), 0) < 60
              THEN TRY_CAST(ct_dmy.y || '-' || lpad(ct_dmy.mo, 2, '0') || '-' || lpad(ct_dmy.d, 2, '0') || ' '
                            || lpad(ct_dmy.h, 2, '0') || ':' || lpad(ct_dmy.mi, 2, '0') || ':'
                            || lpad(coalesce(nullif(ct_dmy.s, ''), '0'), 2, '0') AS TIMESTAMP) END AS created_time_utc,
         CASE WHEN mt_iso.y <> '' AND TRY_CAST(mt_iso.y AS INT) >= 1 AND coalesce(TRY_CAST(mt_iso.h AS INT), 0) < 24
                   AND coalesce(TRY_CAST(mt_iso.mi AS INT), 0) < 60 AND coalesce(TRY_CAST(mt_iso.s AS INT), 0) < 60
                   AND (mt_iso.z IN ('', 'Z') OR (TRY_CAST(substr(mt_iso.z, 2, 2) AS INT) < 24 AND TRY_CAST(substr(mt_iso.z, 5, 2) AS INT) < 60))
              THEN TRY_CAST(mt_iso.y || '-' || mt_iso.mo || '-' || mt_iso.d || ' ' || coalesce(nullif(mt_iso.h, ''), '00')
                            || ':' || coalesce(nullif(mt_iso.mi, ''), '00') || ':' || coalesce(nullif(mt_iso.s, ''), '00')
                            || '.' || rpad(left(mt_iso.f, 6), 6, '0') AS TIMESTAMP)
                   - to_minutes(CASE WHEN mt_iso.z IN ('', 'Z') THEN 0
                                     ELSE (CASE WHEN left(mt_iso.z, 1) = '-' THEN -1 ELSE 1 END)
                                          * (TRY_CAST(substr(mt_iso.z, 2, 2) AS INT) * 60 + TRY_CAST(substr(mt_iso.z, 5, 2) AS INT)) END)
              WHEN mt_dmy.y <> '' AND TRY_CAST(mt_dmy.y AS INT) >= 1 AND TRY_CAST(mt_dmy.h AS INT) < 24 AND TRY_CAST(mt_dmy.mi AS INT) < 60
                   AND coalesce(TRY_CAST(mt_dmy.s AS INT), 0) < 60
              THEN TRY_CAST(mt_dmy.y || '-' || lpad(mt_dmy.mo, 2, '0') || '-' || lpad(mt_dmy.d, 2, '0') || ' '
                            || lpad(mt_dmy.h, 2, '0') || ':' || lpad(mt_dmy.mi, 2, '0') || ':'
                            || lpad(coalesce(nullif(mt_dmy.s, ''), '0'), 2, '0') AS TIMESTAMP) END AS modified_time_utc
  FROM rec_parts
),
rec AS (
  SELECT seq, module, run_id, page_no, pos, landed_at, payload, is_object, record_id,
         json_extract_string(j_owner, '$.id') AS owner_id,
         json_extract_string(j_owner, '$.name') AS owner_name,
         created_time_utc, modified_time_utc,
         coalesce(modified_time_utc,
                  CASE WHEN regexp_full_match(mt_number, '\d{8}')
                       THEN TRY_CAST(substr(mt_number, 1, 4) || '-' || substr(mt_number, 5, 2) || '-'
                                     || substr(mt_number, 7, 2) AS TIMESTAMP) END) AS mark_time,
         payload AS payload_json
  FROM rec_times
),
usr_kv AS (
  SELECT l.*,
         coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT', false) AS is_object,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
              THEN list_zip(json_keys(payload), json_extract(payload, '$.*')) END AS kv
  FROM usr_lines l
),
usr_fields AS (
  SELECT *,
         list_filter(kv, lambda x: x[1] = 'id')[-1][2] AS j_id,
         list_filter(kv, lambda x: x[1] = 'full_name')[-1][2] AS j_full,
         list_filter(kv, lambda x: x[1] = 'name')[-1][2] AS j_name,
         list_filter(kv, lambda x: x[1] = 'email')[-1][2] AS j_email,
         list_filter(kv, lambda x: x[1] = 'status')[-1][2] AS j_status
  FROM usr_kv
),
usr AS (
  SELECT seq, run_id, page_no, pos, landed_at, payload, is_object,
         nullif(trim(CASE json_type(j_id) WHEN 'VARCHAR' THEN json_extract_string(j_id, '$')
                                          WHEN 'NULL' THEN NULL ELSE j_id::VARCHAR END, ws.chars), '') AS record_id,
         coalesce(CASE WHEN json_type(j_full) = 'VARCHAR' AND json_extract_string(j_full, '$') <> ''
                       THEN json_extract_string(j_full, '$') END,
                  CASE json_type(j_name) WHEN 'VARCHAR' THEN json_extract_string(j_name, '$')
                                         WHEN 'NULL' THEN NULL ELSE j_name::VARCHAR END) AS full_name,
         CASE json_type(j_email) WHEN 'VARCHAR' THEN json_extract_string(j_email, '$')
                                 WHEN 'NULL' THEN NULL ELSE j_email::VARCHAR END AS email,
         CASE json_type(j_status) WHEN 'VARCHAR' THEN json_extract_string(j_status, '$')
                                  WHEN 'NULL' THEN NULL ELSE j_status::VARCHAR END AS status,
         payload AS payload_json
  FROM usr_fields, ws
),
-- The page walk: a run is complete at the first terminal page T when pages 1..T all
-- exist and none of them is bad.
pg AS (
  SELECT run_id, page_no, record_count,
         (http_status NOT IN (200, 204, 304) OR error_text IS NOT NULL) AS bad,
         (http_status IN (200, 204, 304) AND error_text IS NULL
          AND (http_status IN (204, 304) OR (http_status = 200 AND coalesce(more_records, false) = false))) AS terminal
  FROM crm_pages WHERE page_no >= 1
),
terminal_ok AS (
  SELECT t.run_id, min(t.page_no) AS last_page
  FROM pg t
  WHERE t.terminal
    AND (SELECT count(DISTINCT p.page_no) FROM pg p WHERE p.run_id = t.run_id AND p.page_no <= t.page_no) = t.page_no
    AND NOT EXISTS (SELECT 1 FROM pg p WHERE p.run_id = t.run_id AND p.page_no <= t.page_no AND p.bad)
  GROUP BY t.run_id
),
first_missing AS (
  SELECT r.run_id,
         CASE WHEN NOT EXISTS (SELECT 1 FROM pg p WHERE p.run_id = r.run_id AND p.page_no = 1) THEN 1
              ELSE (SELECT min(p.page_no + 1) FROM pg p WHERE p.run_id = r.run_id
                      AND NOT EXISTS (SELECT 1 FROM pg q WHERE q.run_id = p.run_id AND q.page_no = p.page_no + 1)) END AS m,
         (SELECT min(p.page_no) FROM pg p WHERE p.run_id = r.run_id AND p.bad) AS b
  FROM crm_runs r
),
verdicts AS (
  SELECT r.run_id, r.module, t.last_page IS NOT NULL AS complete, t.last_page,
         CASE WHEN t.last_page IS NOT NULL
              THEN (SELECT sum(p.record_count) FROM pg p WHERE p.run_id = r.run_id AND p.page_no <= t.last_page) END AS kept_records,
         CASE WHEN t.last_page IS NOT NULL THEN NULL
              WHEN fm.b IS NULL OR fm.m < fm.b THEN 'missing_page' ELSE 'error_page' END AS reason
  FROM crm_runs r LEFT JOIN terminal_ok t USING (run_id) LEFT JOIN first_missing fm USING (run_id)
),
rec_batch AS (
  SELECT l.* FROM rec l JOIN verdicts v USING (run_id)
  WHERE v.complete AND v.module IN ('Contacts', 'Deals') AND l.page_no <= v.last_page
),
usr_batch AS (
  SELECT l.* FROM usr l JOIN verdicts v USING (run_id)
  WHERE v.complete AND v.module = 'users' AND l.page_no <= v.last_page
),
-- UTF-16 length: code points plus one for each character beyond U+FFFF.
run_counts AS (
  SELECT run_id, count(*) AS lines,
         count(*) FILTER (WHERE NOT is_object) AS bad_json,
         count(*) FILTER (WHERE record_id IS NOT NULL
                            AND length(record_id) + length(regexp_replace(record_id, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 100) AS too_long_key,
         count(*) FILTER (WHERE record_id IS NOT NULL AND (
                  length(owner_id) + length(regexp_replace(owner_id, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 100
               OR length(owner_name) + length(regexp_replace(owner_name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 255)) AS too_long_owner,
         0 AS too_long_user,
         max(mark_time) AS batch_mark
  FROM rec_batch GROUP BY run_id
  UNION ALL
  SELECT run_id, count(*), count(*) FILTER (WHERE NOT is_object),
         count(*) FILTER (WHERE record_id IS NOT NULL
                            AND length(record_id) + length(regexp_replace(record_id, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 100),
         0,
         count(*) FILTER (WHERE record_id IS NOT NULL AND (
                  length(full_name) + length(regexp_replace(full_name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 255
               OR length(email) + length(regexp_replace(email, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 320
               OR length(status) + length(regexp_replace(status, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 100)),
         NULL::TIMESTAMP
  FROM usr_batch GROUP BY run_id
),
run_ok AS (
  SELECT r.*, v.complete, v.last_page, v.reason,
         CASE r.module WHEN 'Contacts' THEN 1 WHEN 'Deals' THEN 2 ELSE 3 END AS rank,
         CASE WHEN v.complete THEN coalesce(c.lines, 0) END AS lines,
         CASE WHEN v.complete THEN coalesce(c.bad_json, 0) END AS bad_json,
         CASE WHEN v.complete THEN coalesce(c.too_long_key, 0) END AS too_long_key,
         CASE WHEN v.complete THEN coalesce(c.too_long_owner, 0) END AS too_long_owner,
         CASE WHEN v.complete THEN coalesce(c.too_long_user, 0) END AS too_long_user,
         CASE WHEN r.module <> 'users' THEN c.batch_mark END AS batch_mark,
         v.complete AND coalesce(c.bad_json, 0) = 0 AND coalesce(c.too_long_key, 0) = 0
           AND coalesce(c.too_long_owner, 0) = 0 AND coalesce(c.too_long_user, 0) = 0 AS ok
  FROM crm_runs r JOIN verdicts v USING (run_id, module) LEFT JOIN run_counts c USING (run_id)
),
facts AS (
  SELECT f.*,
         f.ok AND NOT EXISTS (SELECT 1 FROM run_ok e WHERE e.job_id = f.job_id AND e.rank < f.rank AND NOT e.ok) AS written
  FROM run_ok f
),
marks AS (
  SELECT f.*,
         CASE WHEN f.module <> 'users' THEN
           (SELECT e.batch_mark FROM facts e
             WHERE e.module = f.module AND e.written AND e.batch_mark IS NOT NULL AND e.run_id < f.run_id
             ORDER BY e.run_id DESC LIMIT 1) END AS mark_before
  FROM facts f
),
run_facts AS (
  SELECT m.*,
         CASE WHEN m.written AND m.module <> 'users' THEN coalesce(m.batch_mark, m.mark_before) END AS mark_after,
         CASE WHEN m.module <> 'users' AND NOT m.force_full AND m.mark_before IS NOT NULL
              THEN m.mark_before - INTERVAL 5 MINUTE END AS since_utc
  FROM marks m
),
written_rec AS (
  SELECT b.*, f.started_at AS last_synced_at_utc FROM rec_batch b JOIN run_facts f USING (run_id)
  WHERE f.written AND b.record_id IS NOT NULL
),
written_usr AS (
  SELECT b.*, f.started_at AS last_synced_at_utc FROM usr_batch b JOIN run_facts f USING (run_id)
  WHERE f.written AND b.record_id IS NOT NULL
),
stored_records AS (
  SELECT module, record_id, owner_id, owner_name, created_time_utc, modified_time_utc, payload_json, last_synced_at_utc
  FROM written_rec
  QUALIFY row_number() OVER (PARTITION BY module, record_id ORDER BY seq DESC) = 1
),
contacts AS (SELECT * EXCLUDE (module) FROM stored_records WHERE module = 'Contacts'),
deals AS (SELECT * EXCLUDE (module) FROM stored_records WHERE module = 'Deals'),
users AS (
  SELECT record_id, full_name, email, status, payload_json, last_synced_at_utc
  FROM written_usr
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY seq DESC) = 1
)
