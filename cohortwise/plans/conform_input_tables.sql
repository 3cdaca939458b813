WITH known AS (
    SELECT 'plan_tier' AS column_name, plan_tier AS known_label FROM plan_prices
    UNION ALL
    SELECT 'industry', unnest(['Software', 'Healthcare', 'Finance', 'Retail', 'Manufacturing', 'Education', 'Logistics', 'Media'])
    UNION ALL
    SELECT 'event_type', unnest(['new', 'upgrade', 'downgrade', 'cancellation'])
    UNION ALL
    SELECT 'channel', unnest(['Paid Search', 'Paid Social', 'Content', 'Referral', 'Outbound', 'Webinar', 'Partner', 'Trade Show'])
),
stored AS (
    SELECT 'customers' AS table_name, 'plan_tier' AS column_name, plan_tier AS stored_label, customer_id AS id FROM customers
    UNION ALL
    SELECT 'customers', 'industry', industry, customer_id FROM customers
    UNION ALL
    SELECT 'subscriptions', 'plan_tier', plan_tier, subscription_id FROM subscriptions
    UNION ALL
    SELECT 'subscriptions', 'event_type', event_type, subscription_id FROM subscriptions
    UNION ALL
    SELECT 'marketing_touchpoints', 'channel', channel, touchpoint_id FROM marketing_touchpoints
)
SELECT s.table_name, s.column_name, s.stored_label, k.known_label, count(DISTINCT s.id) AS row_count
FROM stored s
LEFT JOIN known k
    ON k.column_name = s.column_name
    AND translate(k.known_label, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = translate(
        regexp_replace(s.stored_label, '^[\x09-\x0D\x{85}\pZ]+|[\x09-\x0D\x{85}\pZ]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    )
GROUP BY ALL
