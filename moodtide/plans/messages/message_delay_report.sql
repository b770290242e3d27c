SELECT datetime, messages, shifted,
       delays[(messages + 1) // 2] AS median_delay,
       delays[(99 * messages + 99) // 100] AS p99_delay,
       delays[messages] AS max_delay
FROM (
    SELECT strftime(make_timestamp(arrived), '%Y%m%d%H') AS datetime, count(*) AS messages,
           count(*) FILTER (arrived // 60000000 <> sent // 60000000) AS shifted,
           list_sort(list((arrived - sent) / 1e6)) AS delays
    FROM (SELECT epoch_us(arrived_at) AS arrived, epoch_us(ts) AS sent FROM messages)
    WHERE sent IS NOT NULL
    GROUP BY 1
)
