-- Activity rows that cannot become events: an unknown type first, else no matching customer.
SELECT a.activity_key, a.customer_id, a.activity_type, a.occurred_at,
       CASE WHEN a.activity_type IS NULL
                 OR a.activity_type NOT IN ('usage', 'invoice', 'payment', 'support_call', 'plan_change') THEN 'event_type'
            ELSE 'customer_id' END AS reason
FROM activity_feed a
WHERE a.activity_type IS NULL
   OR a.activity_type NOT IN ('usage', 'invoice', 'payment', 'support_call', 'plan_change')
   OR NOT EXISTS (SELECT 1 FROM customer_master m WHERE m.CustomerID = a.customer_id)
