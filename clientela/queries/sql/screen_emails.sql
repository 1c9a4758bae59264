SELECT row_id, customer_code, email, status FROM contact_entries
