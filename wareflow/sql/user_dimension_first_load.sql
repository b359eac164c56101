SELECT user_id, login_name, name, phone_num, email, user_level, birthday, gender,
       timezone('UTC', create_time) AS create_time, timezone('UTC', operate_time) AS operate_time,
       DATE '2025-07-01' AS start_date, DATE '9999-12-31' AS end_date
FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                                   ORDER BY coalesce(operate_time, create_time) DESC,
                                            user_level DESC NULLS LAST, email DESC NULLS LAST,
                                            login_name DESC NULLS LAST, name DESC NULLS LAST,
                                            phone_num DESC NULLS LAST, birthday DESC NULLS LAST,
                                            gender DESC NULLS LAST) AS rn
      FROM user_info WHERE dt <= DATE '2025-07-01')
WHERE rn = 1
