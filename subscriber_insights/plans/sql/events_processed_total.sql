-- Deduplicated events applied, summed over summaries.
SELECT CAST(coalesce(sum(events_processed), 0) AS BIGINT) AS events FROM operations_state
