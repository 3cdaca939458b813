-- Accounts whose company names differ only in case, white space or legal form, taken together.
WITH n AS (
  SELECT *, lower(trim(regexp_replace(company_name, '[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS name
  FROM customers
), c AS (
  SELECT *, regexp_replace(name, ' (inc\.|llc|pty ltd|ltd|gmbh|s\.a\.|ab|k\.k\.|b\.v\.)$', '') AS company FROM n WHERE name <> ''
), paid AS (
  SELECT customer_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM revenue_events) GROUP BY customer_id
), a AS (
  SELECT c.*, paid, EXISTS (SELECT 1 FROM c o WHERE o.company = c.company AND o.customer_id <> c.customer_id
                            AND o.is_churned = 1 AND o.churn_date < c.signup_date) AS replaces
  FROM c LEFT JOIN paid USING (customer_id)
)
SELECT min(customer_id) AS first_customer_id, arg_min(company_name, customer_id) AS company_name, count(*) AS accounts,
       count(*) FILTER (is_churned = 1) AS lost_accounts, count(*) FILTER (replaces) AS replacement_accounts,
       CAST(coalesce(sum(paid), 0) AS DECIMAL(28,2)) AS total_revenue
FROM a GROUP BY company HAVING count(*) >= 2
