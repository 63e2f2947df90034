-- Null text in purchase_uploads becomes Unknown.
SELECT coalesce(customer_id, 'Unknown') AS customer_id, coalesce(full_name, 'Unknown') AS full_name,
       coalesce(email, 'Unknown') AS email, coalesce(gender, 'Unknown') AS gender, coalesce(age, 'Unknown') AS age,
       coalesce(country, 'Unknown') AS country, coalesce(purchase_amount, 'Unknown') AS purchase_amount,
       coalesce(purchase_date, 'Unknown') AS purchase_date, coalesce(product_category, 'Unknown') AS product_category
FROM purchase_uploads
