-- Marketing events per behaviour.
SELECT behavior, count(*) AS count FROM marketing_events GROUP BY behavior
