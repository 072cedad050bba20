-- The display periods with both ends as dates, null where they are unreadable.
WITH spellings AS (
    SELECT DISTINCT unnest([pres_eff_date, pres_disc_date]) AS text FROM presentation_dates
), readable AS (
    SELECT text,
           CASE WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?')
                    THEN try_strptime(text, '%Y-%m-%d')
                WHEN regexp_full_match(text, '\d{4}/\d\d?/\d\d?')
                    THEN try_strptime(text, '%Y/%m/%d')
                WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}')
                    THEN try_strptime(text, '%m/%d/%Y')
           END::DATE AS day
    FROM spellings
    WHERE text NOT LIKE '%0000%'
)
SELECT sku, store_num, first_day.day AS pres_eff_date, last_day.day AS pres_disc_date
FROM presentation_dates
LEFT JOIN readable first_day ON first_day.text = pres_eff_date
LEFT JOIN readable last_day ON last_day.text = pres_disc_date
