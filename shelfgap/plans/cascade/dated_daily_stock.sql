-- The daily export with post_date as a date, null where it is unreadable.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(post_date, '\d{4}/\d\d?/\d\d?') AND post_date NOT LIKE '0000%'
         THEN try_strptime(post_date, '%Y/%m/%d')::DATE END AS post_date)
FROM daily_stock
