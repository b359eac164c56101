WITH
-- include: geo
-- include: cargo
done AS (SELECT 1)
SELECT * FROM cargo_daily
