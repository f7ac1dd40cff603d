-- Line count of collection summary in the event store export.
SELECT 'summary' AS collection, count(*) AS documents FROM event_docs WHERE coll = 'summary'
