-- Event ids stored more than once, with delivery counts and arrival positions.
SELECT event_id, count(*) AS deliveries, count(DISTINCT seq) AS distinct_seqs,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM event_archive
GROUP BY event_id
HAVING count(*) >= 2
