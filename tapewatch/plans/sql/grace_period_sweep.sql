WITH judged AS (
    SELECT grace_days, count(*) AS own, count(*) FILTER (end_date + grace_days <= stream_date) AS missed
    FROM (SELECT *, unnest([0, 1, 3, 7, 30]) AS grace_days FROM tick_windows) GROUP BY grace_days, tick_id
)
SELECT grace_days, count(own) AS tick_count, coalesce(sum(missed), 0)::BIGINT AS missed_windows,
       count(*) FILTER (missed > 0) AS affected_ticks, count(*) FILTER (missed = own) AS lost_ticks
FROM unnest([0, 1, 3, 7, 30]) graces(grace_days) LEFT JOIN judged USING (grace_days)
GROUP BY grace_days
