WITH timed AS (
    SELECT DISTINCT *,
           CASE WHEN an BETWEEN 1 AND 9999 THEN try(make_date(an, mois, jour)) END AS accident_date,
           CASE WHEN hrmn SIMILAR TO '\d\d:\d\d|\d{1,4}'
                THEN replace(hrmn, ':', '')::INT END AS hhmm
    FROM accidents
)
SELECT (dayofweek(accident_date) + 1)::INT AS weekday_no,
       CASE WHEN hhmm < 2400 AND hhmm % 100 < 60 THEN hhmm // 100 END AS accident_hour,
       count(*) AS accident_count
FROM timed
GROUP BY weekday_no, accident_hour
