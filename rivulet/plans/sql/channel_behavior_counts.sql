-- Marketing events per channel and behaviour.
SELECT channel, behavior, count(*) AS count FROM marketing_events GROUP BY channel, behavior
