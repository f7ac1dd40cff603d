-- Lines per collection of the event store export.
SELECT coll, count(*) AS documents FROM event_docs GROUP BY coll
