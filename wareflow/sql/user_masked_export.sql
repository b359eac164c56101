WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id
                                     ORDER BY coalesce(operate_time, create_time) DESC,
                                              user_level DESC NULLS LAST, email DESC NULLS LAST,
                                              login_name DESC NULLS LAST, name DESC NULLS LAST,
                                              phone_num DESC NULLS LAST) AS rn
        FROM user_info WHERE dt <= DATE '2025-07-01')
    WHERE rn = 1
)
SELECT user_id,
       CASE WHEN length(regexp_replace(name, '^\s+|\s+$', '', 'g')) > 0
            THEN substring(regexp_replace(name, '^\s+|\s+$', '', 'g'), 1, 1) || '*' END AS name_masked,
       CASE WHEN regexp_full_match(phone_num, '1[3-9][0-9]{9}') THEN md5(phone_num) END AS phone_md5,
       CASE WHEN regexp_full_match(email, '[a-zA-Z0-9_-]+@[a-zA-Z0-9_-]+(\.[a-zA-Z0-9_-]+)+')
            THEN md5(email) END AS email_md5,
       user_level, gender
FROM latest
