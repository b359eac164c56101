distinct_lines AS (
    SELECT DISTINCT line FROM app_log
),
json_lines AS (
    SELECT CAST(line AS JSON) AS j FROM distinct_lines WHERE json_valid(line)
),
fields AS (
    SELECT json_extract_string(j, '$.common.mid') AS mid,
           json_extract_string(j, '$.common.sid') AS sid,
           json_extract_string(j, '$.common.uid') AS uid,
           json_extract_string(j, '$.common.ch') AS ch,
           json_extract_string(j, '$.common.ar') AS ar,
           json_extract_string(j, '$.common.vc') AS vc,
           json_extract_string(j, '$.common.is_new') AS is_new,
           json_extract_string(j, '$.page.page_id') AS page_id,
           json_extract_string(j, '$.page.last_page_id') AS last_page_id,
           json_extract_string(j, '$.page.item') AS item,
           json_extract_string(j, '$.page.item_type') AS item_type,
           json_extract_string(j, '$.page.during_time') AS during_time,
           json_extract_string(j, '$.ts') AS ts
    FROM json_lines
    WHERE json_type(j) = 'OBJECT'
),
views AS (
    SELECT mid AS device_id,
           CASE WHEN regexp_full_match(uid, '-?[0-9]{1,18}') THEN CAST(uid AS BIGINT) END AS user_id,
           sid AS session_id,
           lower(regexp_replace(ch, '^\s+|\s+$', '', 'g')) AS channel,
           CASE WHEN regexp_full_match(ar, '-?[0-9]{1,18}') THEN CAST(ar AS BIGINT) END AS province_id,
           vc AS app_version, is_new, page_id, last_page_id, item, item_type,
           CASE WHEN regexp_full_match(during_time, '-?[0-9]{1,18}')
                THEN CAST(during_time AS BIGINT) END AS during_time,
           make_timestamp(CAST(ts AS BIGINT) * 1000) AS view_time,
           CAST(make_timestamp(CAST(ts AS BIGINT) * 1000) AS DATE) AS dt
    FROM fields
    WHERE mid IS NOT NULL AND sid IS NOT NULL AND page_id IS NOT NULL
      AND regexp_full_match(ts, '[0-9]{1,18}')
)
