-- Each store's first month with a bad-debt rate of at least 0.2, as that month's last day.
SELECT store_id, last_day(min(try_strptime(month, '%Y%m'))) AS as_of
FROM performance WHERE bad_rate >= 0.2 AND try_strptime(month, '%Y%m') IS NOT NULL
GROUP BY store_id
