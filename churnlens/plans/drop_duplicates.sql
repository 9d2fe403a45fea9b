-- Rows of the customer export kept once per identical copy.
SELECT DISTINCT * FROM telco_customers
