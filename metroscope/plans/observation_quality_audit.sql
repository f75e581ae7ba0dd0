, t AS (
    SELECT trim(series_id) AS sid, year, trim(period) AS p, trim(value) AS v, trim(footnote_codes) AS f,
           series_id <> trim(series_id) AS padded
    FROM sm_observations
),
k AS (SELECT sid, year, p, count(DISTINCT v) AS nv FROM t GROUP BY 1, 2, 3),
d AS (SELECT sid, count(*) AS distinct_rows FROM (SELECT DISTINCT sid, year, p, v, f FROM t) GROUP BY 1)
SELECT t.sid AS series_id, count(*) AS rows,
       (SELECT count(*) FROM k WHERE k.sid = t.sid) AS keys,
       count(*) - max(d.distinct_rows) AS exact_repeats,
       (SELECT count(*) FROM k WHERE k.sid = t.sid AND nv >= 2) AS conflicting_keys,
       CAST(sum(CASE WHEN v = '-' THEN 1 ELSE 0 END) AS BIGINT) AS missing,
       CAST(sum(CASE WHEN v = '-' OR regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 0 ELSE 1 END) AS BIGINT) AS unreadable,
       CAST(sum(CASE WHEN padded THEN 1 ELSE 0 END) AS BIGINT) AS padded_ids
FROM t JOIN d ON d.sid = t.sid
GROUP BY t.sid
