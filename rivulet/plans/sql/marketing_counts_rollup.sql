-- Marketing events per (channel, behaviour), plus per behaviour over all channels.
SELECT channel, behavior, false AS all_channels, count(*) AS count FROM marketing_events GROUP BY channel, behavior
UNION ALL
SELECT CAST(NULL AS VARCHAR), behavior, true, count(*) FROM marketing_events GROUP BY behavior
