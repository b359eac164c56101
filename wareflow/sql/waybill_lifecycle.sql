WITH
-- include: geo
-- include: cargo
done AS (SELECT 1)
SELECT c.cargo_id, waybill_id, c.cargo_type, status, amount,
       CAST(try_strptime(replace(trim(create_time), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS DATE) AS start_date,
       CASE WHEN status IN ('60080', '60999') THEN CAST(ut AS DATE) ELSE DATE '9999-12-31' END AS end_date
FROM (SELECT *, unnest(cargo) AS c FROM clatest)
