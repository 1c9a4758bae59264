SELECT row_id, customer_code, email FROM contacts WHERE is_valid
