SELECT * RENAME (storeid_norm AS storeid), ordertime::DATE AS order_date FROM ${silver_region_copy}
