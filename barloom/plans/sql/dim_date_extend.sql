SELECT
    full_date, coalesce(dim_date.date_key, strftime(full_date, '%Y%m%d')::BIGINT) AS date_key,
    year(full_date)::INT AS year, quarter(full_date)::INT AS quarter, month(full_date)::INT AS month,
    day(full_date)::INT AS day, (isodow(full_date) - 1)::INT AS day_of_week, dayname(full_date) AS day_name,
    monthname(full_date) AS month_name, isodow(full_date) > 5 AS is_weekend, false AS is_holiday,
    dim_date.date_key IS NULL AS is_new
FROM dim_date FULL JOIN (SELECT DISTINCT bar_time::DATE AS full_date FROM ({{clean_bars}})) USING (full_date)
